"""Column expressions and user-function support."""
