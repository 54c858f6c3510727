"""Runnable jobs and reports. Each takes a SparkSession and the folder holding the
landed tables, and returns a DataFrame (or runs a load and reports on it)."""
