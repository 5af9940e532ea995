"""Batch jobs that write tables or publish messages. All of them are safe to run again.

Each job takes a session, the folder of the shop's tables and an `output_dir`, and returns what it wrote, read
back. The input tables are never changed. Without an `output_dir` a job makes a trial run in scratch space.
"""
