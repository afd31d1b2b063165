"""Column expressions for dates, numbers, distributions, CSV fields and display formatting."""
