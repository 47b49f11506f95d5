"""Audit log maintenance and run analytics."""
