"""Column expressions: segment rules and lookups, fixed bands, labels, text keys."""
