"""Column-level helpers: rounding, parsing, UTC formatting and rule ladders."""
