"""Column expressions shared by the jobs: dates, words and distances."""
