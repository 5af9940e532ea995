"""Market basket analysis: products that are bought together."""
