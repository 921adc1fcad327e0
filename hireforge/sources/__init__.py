"""Data sources and sinks: landing files, catalog tables and scratch storage."""
