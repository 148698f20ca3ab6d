"""Statistical models of latency, errors, traffic, users and messages."""
