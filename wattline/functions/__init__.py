"""Column expressions: message decoding, JSON parsing, lenient casts, indicators."""
