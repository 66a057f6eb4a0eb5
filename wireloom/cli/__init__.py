"""Command-line interface: ``python -m wireloom <job> ...``."""
