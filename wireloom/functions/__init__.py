"""Column expressions for text fields, timestamps, addresses, sums and vectors."""
