"""Structured Streaming jobs. They never drop late data, and restart without data loss or duplicates."""
