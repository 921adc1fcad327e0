"""Generic DataFrame operators that work on any feed, regardless of schema and keys."""
