"""Data sources: the shop's tables, message topics and message wire formats."""
