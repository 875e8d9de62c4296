"""User activity analysis and anomaly detection."""
