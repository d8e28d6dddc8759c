"""Column expressions: derived trip features and exact decimal aggregates."""
