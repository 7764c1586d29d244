"""Column expressions shared by the jobs: parsing, text analysis and time buckets."""
