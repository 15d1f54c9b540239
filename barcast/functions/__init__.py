"""Column expressions for numbers, dates, signals and error metrics."""
