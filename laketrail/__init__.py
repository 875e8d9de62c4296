"""Access-audit analytics for data lakes, on PySpark."""

__version__ = "0.1.0"
