"""Read-only checks and summaries that take DataFrames and return a single DataFrame."""
