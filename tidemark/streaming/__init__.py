"""Structured Streaming jobs. Each returns the started query and resumes from its checkpoint."""
