"""Batch jobs that maintain stored tables. All are safe to rerun."""
