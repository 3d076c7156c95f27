"""Models trained on the collected data and persisted for scoring new rows."""
