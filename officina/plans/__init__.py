"""The jobs: each function taking (spark, data_dir) reads the project tables and returns a DataFrame."""
