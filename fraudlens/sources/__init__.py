"""Sources and sinks: Parquet folders, CSV, the Spark catalog, JDBC and shared scratch space."""
