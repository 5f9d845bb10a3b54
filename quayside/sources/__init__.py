"""Sources and sinks: Parquet and CSV files, catalog tables and JDBC databases."""
