"""Restartable jobs that move data through the layers of a persisted lakehouse."""
