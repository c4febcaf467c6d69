"""Column expressions shared by the operators: cleaning, statistics, hashing and text."""
