"""I/O for landing files, exports, date-partitioned datasets and versioned Parquet tables."""
