"""Batch jobs that write tables, and the application that orchestrates them."""
