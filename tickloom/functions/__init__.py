"""Column expressions shared by the operators. Arguments are column names or SQL expressions."""
