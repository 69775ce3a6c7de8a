"""Structured Streaming jobs that update the lakehouse layers and materialized views."""
