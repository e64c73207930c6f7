"""Column expressions for dates, JSON text, event parameters and ordering."""
