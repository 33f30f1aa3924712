"""Transformations from bronze sheet rows to typed entity tables."""
