"""Column expressions shared by the analytics; all are Spark built-ins."""
