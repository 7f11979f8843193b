"""Cluster monitoring on Spark: builds hourly views, live views and reports from metric lines."""

__version__ = "0.1.0"
