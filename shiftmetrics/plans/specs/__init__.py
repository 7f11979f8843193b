"""Spec topic queries: node groups, the shift calendar and their coverage of the samples."""
