"""Audit activity correlated with the load on the hosts that served it."""
