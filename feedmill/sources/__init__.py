"""Data sources and sinks: exported files, topics, Parquet directories and databases."""
