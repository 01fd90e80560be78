"""Reading source tables, and writing result tables, CSV files and intermediate results."""
