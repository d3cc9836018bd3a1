"""Column expressions: text rules, JSON access and score arithmetic."""
