"""Structured Streaming jobs. Each one can run continuously or drain a backlog and stop."""
