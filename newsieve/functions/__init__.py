"""Column expressions: text analysis, article fields, term weights and title distance."""
