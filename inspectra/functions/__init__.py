"""Column expressions: text normalisation, encodings and grade arithmetic."""
