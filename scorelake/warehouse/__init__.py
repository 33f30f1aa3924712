"""The star schema: dimensions, facts and their catalog tables."""
