"""Job output tables, stored as Parquet folders on any file system Spark supports."""
