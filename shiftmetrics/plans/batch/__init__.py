"""The batch layer: building, backfilling and repairing the hourly view."""
