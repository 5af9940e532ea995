"""Customer journeys from product views and wishlist additions to sales."""
