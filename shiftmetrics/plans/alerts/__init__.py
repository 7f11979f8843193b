"""Alerting and anomaly detection: threshold breaches, outliers, silent nodes and incident context."""
