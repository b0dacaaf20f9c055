"""End-to-end jobs: each reads the tables from a folder and returns a DataFrame."""
