"""Sources and sinks: Parquet, CSV, SQL databases, the Spark catalog and transactional tables."""
