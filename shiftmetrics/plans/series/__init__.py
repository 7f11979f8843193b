"""Time series analyses."""
