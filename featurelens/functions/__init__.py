"""Column expressions shared by the operators: type kinds, NaN handling and statistics."""
