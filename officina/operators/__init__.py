"""Column functions and row operators composed by the jobs."""
