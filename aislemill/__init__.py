"""Spark jobs that turn paginated retail product feeds into tables, audit trails and price analytics."""

__version__ = "0.1.0"
