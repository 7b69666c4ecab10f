"""Query plans: from the input tables to figures, scorecards, reports and the outbox."""
