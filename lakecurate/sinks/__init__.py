"""Writers: Parquet staging, CSV export and partitioned catalog tables."""
