"""Input readers and Parquet result storage for any Hadoop-compatible file system."""
