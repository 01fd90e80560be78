"""Data quality checks on the source tables, to run before relying on a measurement."""
