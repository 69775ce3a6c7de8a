"""Synthetic bank data at any scale, reproducible on any cluster for a given seed."""
