"""Incremental loads that update a table batch by batch instead of rebuilding it."""
