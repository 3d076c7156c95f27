"""Data sources: landed tables, files, and live or recorded web services."""
