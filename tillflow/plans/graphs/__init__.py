"""Graph analytics on products and accounts."""
