"""Hiring-funnel analytics on Spark.

Reads job-application records (CSV snapshots, Markdown notes, export
histories), cleans them into one typed ``applications`` relation and computes
status shares, durations, activity timelines, history tables and data-quality
reports as plain DataFrame-to-DataFrame functions.
"""

__version__ = "0.1.0"
