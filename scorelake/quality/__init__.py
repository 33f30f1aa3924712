"""Data-quality rules, their summaries and data profiling."""
