"""Structured Streaming jobs.

Each takes a SparkSession, the shop's data directory, an `output_dir` and a `Pace`. With the default trigger,
a job processes all available data, stops and returns its table; with an interval, it keeps running. When restarted
with the same `output_dir`, it resumes from its checkpoint without data loss or duplicates.
"""
