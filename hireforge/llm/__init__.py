"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with the columns `doc_id` and `text`. Reports return `doc_id` plus their own columns and ignore
other input columns, so names cannot collide. Filters and text transformations preserve all input columns.
"""
