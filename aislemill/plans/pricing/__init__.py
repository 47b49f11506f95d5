"""Price histories, offers and comparisons."""
