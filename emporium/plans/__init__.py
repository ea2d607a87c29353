"""Ready-made jobs over a folder of the store's Parquet tables."""
