"""Benchmark contamination detection for text corpora."""
