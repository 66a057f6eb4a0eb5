"""Models of host behaviour, trained and applied on Spark."""
