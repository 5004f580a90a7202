"""Column functions: JSON, epochs, LIKE patterns, cosine similarity."""
