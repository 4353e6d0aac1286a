"""Batch jobs that write to a store's tables. Each is safe to rerun after a failure."""
