"""Structured Streaming jobs. Each one resumes after a restart without data loss or duplicates."""
