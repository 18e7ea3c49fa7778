"""I/O for the landing zone, raw archive, staging tables and persistent tables."""
