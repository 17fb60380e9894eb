"""Column expressions: money, country lists, strict casts."""
