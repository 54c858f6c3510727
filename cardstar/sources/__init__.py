"""Sources and sinks: landing-zone JSON, stream appends and versioned Parquet tables."""
