"""Column expressions for parsing numbers, JSON and text, and helpers for naming columns."""
