"""Data quality: feed profiling, completeness and late-arriving data."""
