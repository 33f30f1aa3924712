"""Readers for delivered workbooks and tables."""
