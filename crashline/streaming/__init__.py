"""Structured Streaming jobs that incrementally update tables and counts as feed data arrives."""
