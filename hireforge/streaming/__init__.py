"""Structured Streaming implementations of the jobs. All of them resume from a checkpoint."""
