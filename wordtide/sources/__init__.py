"""Where messages come from: the live log, its Parquet archive, and producer files."""
