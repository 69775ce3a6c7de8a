"""Jobs that correct stored data: quarantine release, load rollback and PII erasure."""
