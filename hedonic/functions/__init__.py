"""Column expressions: tokens, packed lists, projections and geometry math."""
