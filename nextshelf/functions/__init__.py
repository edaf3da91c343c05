"""Column expressions and shared Arrow conversion helpers for NumPy-based tasks."""
