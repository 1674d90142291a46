"""Batch and streaming readers for stored tables, CSV files and the record topic."""
