"""DataFrame operators shared by the plans: counting, periods, mappings and text."""
