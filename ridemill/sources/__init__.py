"""Data sources and sinks: CSV files, archives, Parquet tables and databases."""
