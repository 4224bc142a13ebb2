"""Column expressions: stamps, categories, JSON text and view naming."""
