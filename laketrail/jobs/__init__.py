"""Batch jobs that write indexes, tables and reports."""
