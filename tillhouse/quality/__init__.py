"""Data profiling and quality checks for raw and stored tables. Failed checks are returned as rows, never raised."""
