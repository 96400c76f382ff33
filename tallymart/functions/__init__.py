"""Column expressions shared across jobs, so that each business term is defined once."""
