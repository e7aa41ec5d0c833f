"""Structured Streaming jobs over snapshot files as they land.

Files are read by Spark's file source in order of landing time; progress and
state live in the query's checkpoint folder, so a stopped job resumes without
losing or repeating a file. Results that are updated in place are kept as a
changelog table (one partition per micro-batch, rewritten idempotently on
replay) and read as the latest row per key.
"""
