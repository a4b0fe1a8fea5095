"""Column expressions shared by the operators: timestamps, numbers, text, JSON bodies and CSV cells."""
