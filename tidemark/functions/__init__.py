"""Column expressions for string checks, timestamps, type coercion, CSV parsing and file naming."""
