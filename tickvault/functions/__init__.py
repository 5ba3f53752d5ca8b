"""Column expressions: bar typing, payload decoding and request addresses."""
