"""Readers and writers for audit files, mapping CSVs, indexes, reports and updatable tables."""
