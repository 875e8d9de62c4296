"""Cluster application timelines and resource costs, correlated with the audit trail."""
