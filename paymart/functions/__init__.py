"""Column expressions shared by the operators: parsing rules and money maths."""
