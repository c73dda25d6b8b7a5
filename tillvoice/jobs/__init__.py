"""Batch jobs that modify stored tables. Each is safe to retry."""
