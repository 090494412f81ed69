"""Column functions shared by the jobs: week rounding, release years, rating checks."""
