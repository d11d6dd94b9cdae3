"""Reading the clinical tables and code lists, and writing stages and extracts."""
