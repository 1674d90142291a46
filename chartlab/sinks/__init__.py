"""Table and document sinks with atomic writes."""
