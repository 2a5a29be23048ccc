"""Readers for export files, delivery feeds and landing tables."""
