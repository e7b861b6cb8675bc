"""Column-expression helpers shared by the jobs (clock, text, money, preferences)."""
