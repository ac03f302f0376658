"""Column expressions for geometry text, distances and cell indices."""
