"""Readers of the stored tables and the CSV exports, and the sinks."""
