"""Column expressions for times, coordinates and text."""
