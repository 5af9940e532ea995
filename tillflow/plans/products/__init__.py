"""Product catalogue, popularity, customer feedback and price history."""
