"""Column expressions shared by operators: parsing, rules and hashing."""
