"""Table readers with fixed schemas, raw-format readers and stage writers."""
