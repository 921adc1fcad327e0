"""Hiring reports over the silver tables."""
