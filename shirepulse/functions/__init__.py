"""Column expressions for type conversion, JSON parsing, timestamps, geometry and display formatting."""
