"""Data quality checks for the audit trail: fields, timestamps and ingestion lag."""
