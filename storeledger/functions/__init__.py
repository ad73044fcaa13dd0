"""Column expressions shared by the jobs: date parsing, keys, exact ratios."""
