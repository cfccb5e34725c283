"""PySpark sales reporting and data quality jobs for a phone sales business."""

__version__ = "0.1.0"
