"""Models trained on the extracted records."""
