"""Near-duplicate detection based on word shingle similarity."""
