"""Typed, validated views of the input tables, shared by all jobs."""
