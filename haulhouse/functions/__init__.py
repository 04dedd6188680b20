"""Column expressions for cleaning and parsing values. They use no UDFs and never raise on invalid input."""
