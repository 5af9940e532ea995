"""Data quality checks on stored data: counters, field domains, referential integrity and late arrivals."""
