"""Column expressions: parsing dates and numbers, comparing values, normalizing text."""
