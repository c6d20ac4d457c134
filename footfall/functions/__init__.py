"""Column expressions for parsing and deriving access log fields."""
