"""Serving layer: queries over the stored batch and speed views."""
