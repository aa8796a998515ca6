"""Data sources: input tables, text files, raw JSON pages and a paginated API."""
