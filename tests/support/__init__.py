"""Synthetic test data, reference implementations of the jobs, and comparison helpers."""
