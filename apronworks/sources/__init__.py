"""Reading and writing: declared schemas, files, Parquet tables and shared scratch space."""
