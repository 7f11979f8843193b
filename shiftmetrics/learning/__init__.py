"""Machine learning jobs on metric samples: clustering, classification, forecasting and anomaly detection."""
