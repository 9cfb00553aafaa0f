"""Data sources and sinks: feeds, tables, topics and scratch storage."""
