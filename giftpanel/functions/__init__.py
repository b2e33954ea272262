"""Column expressions for parsing, cleaning and comparing scalar values."""
