"""Table-level data lineage inferred from application accesses."""
