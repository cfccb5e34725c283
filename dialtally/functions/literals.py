"""Helpers for literals that are too large to build element by element."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding the per-element JVM calls of `lit`."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
