"""Data sources and sinks: topics, Parquet stores and SQL tables."""
