"""Column expressions shared by the operators: JSON typing, decoding, event fields."""
