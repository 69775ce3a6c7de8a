"""Lastro: a retail bank's lakehouse and analytics on Apache Spark."""
