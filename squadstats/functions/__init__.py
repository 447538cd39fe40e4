"""Column expressions: number parsing, ordering keys and strict JSON decoding."""
