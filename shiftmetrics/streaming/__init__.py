"""Structured Streaming jobs for the speed layer and other continuously updated tables."""
