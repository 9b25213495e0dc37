"""Read input tables, and write collections, indexes and results as Parquet."""
