"""Read-only reports on the chart table, the saved responses and the topic."""
