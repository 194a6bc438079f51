"""Table schemas, readers and writers for any Spark-supported file system."""
