"""Operational reports over the run log."""
