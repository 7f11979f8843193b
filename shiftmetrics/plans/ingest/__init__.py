"""Metric topic ingestion: archiving, delivery checks and sender statistics."""
