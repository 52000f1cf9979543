"""Whole jobs: report runs, user SQL and the table-reading job functions."""
