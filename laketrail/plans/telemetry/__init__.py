"""Analyses of cluster metrics and service logs."""
