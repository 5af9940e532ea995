"""Customer profiles, value and retention."""
