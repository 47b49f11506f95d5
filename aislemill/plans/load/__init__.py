"""Loading of the per-category raw tables."""
