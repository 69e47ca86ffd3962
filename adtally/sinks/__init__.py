"""Data sinks: Parquet tables and logs, the quarantine and an external database."""
