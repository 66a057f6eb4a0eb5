"""Readers and writers for log files, topics and stored tables."""
