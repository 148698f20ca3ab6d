"""Batch jobs that orchestrate the read, validation and write steps."""
