"""Revenue over time, and by region, payment, category, supplier and discount."""
