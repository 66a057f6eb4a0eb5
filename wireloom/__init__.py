"""Firewall, flow and directory-server log analytics on Apache Spark."""

__version__ = "0.1.0"
