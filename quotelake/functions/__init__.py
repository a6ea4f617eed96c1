"""Column expressions shared by the jobs, implemented using only built-in Spark functions."""
