"""Column expressions: predicates, name cleaning, code parsing, measures and text."""
