"""Event ingestion and analytics for an online shop, on Apache Spark."""
