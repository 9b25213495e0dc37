"""Column expressions and small numeric helpers that run on executors."""
