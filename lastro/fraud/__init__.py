"""Rules, scores and samples that select transactions for fraud review."""
