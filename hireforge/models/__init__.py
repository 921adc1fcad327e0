"""Lightweight statistical models, each fitted across all groups at once using aggregations."""
