"""The bank's data model: source feeds, labels and table definitions."""
