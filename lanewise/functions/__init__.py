"""Column expressions for field parsing, payload encoding, timestamps, geometry and statistics."""
