"""Column expressions: text comparison and the birth-date and age arithmetic."""
