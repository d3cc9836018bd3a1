"""Commands that chain the operators and write their tables, plus one job per query."""
