"""Readers for log files, log tables, the users database, schema documents and saved watermarks."""
