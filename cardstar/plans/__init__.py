"""Multi-table plans: the one-pass rebuild and the daily incremental load."""
