"""Column expressions shared by the jobs: cleaning, predicates, dates, text."""
