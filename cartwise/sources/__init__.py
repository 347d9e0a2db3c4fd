"""Readers of the raw tables and request bodies, and the table sinks."""
