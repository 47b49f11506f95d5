"""Extraction of product records, their schemas and JSON exports from captured pages."""
