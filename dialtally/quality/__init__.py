"""Data quality rules, the quality gate that enforces them, and diagnostics for failed checks."""
