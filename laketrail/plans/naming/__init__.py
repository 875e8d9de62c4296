"""Resolve storage paths to database and table names, and maintain the underlying mapping."""
