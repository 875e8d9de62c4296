"""Data usage analytics: access patterns, volumes and trends."""
