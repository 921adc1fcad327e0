"""Record change history derived from the sequence of bronze batches."""
