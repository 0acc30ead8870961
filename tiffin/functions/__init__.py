"""Column expressions for JSON fields, timestamps and pay rules."""
