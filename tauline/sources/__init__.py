"""Schema definitions and readers for input tables and CSV files."""
