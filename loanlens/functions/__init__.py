"""Column expressions shared by all tables, using only built-in Spark functions."""
