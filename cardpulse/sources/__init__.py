"""I/O for Parquet tables, CSV extracts and the shared working directory."""
