"""Data sources: stored tables, the feed registry, HTTP APIs and their JSON responses."""
