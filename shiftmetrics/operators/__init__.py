"""Reusable DataFrame transformations: parsing, labelling, and skew-tolerant joins and scans."""
