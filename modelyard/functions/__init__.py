"""Column expressions. All use only built-in Spark functions, so none needs a Python worker."""
