"""Where counts go: a relational table over JDBC, and Parquet folders."""
