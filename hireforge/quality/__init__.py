"""Data quality checks within and between the bronze and silver layers."""
