"""Column expressions for names, dates and scores."""
