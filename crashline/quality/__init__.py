"""Profiling, audits and consistency checks for incoming data and landing tables."""
