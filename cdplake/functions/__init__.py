"""Column expressions shared by the operators: days, months, keys, JSON, bytes, draws."""
