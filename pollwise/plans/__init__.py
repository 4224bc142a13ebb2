"""End-to-end jobs. Each job reads tables from a data folder and returns a DataFrame."""
