"""Readers that load stored tables, JSON responses and log text into DataFrames."""
