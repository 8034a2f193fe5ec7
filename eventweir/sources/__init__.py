"""Data sources for the input feeds."""
