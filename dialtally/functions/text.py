"""String column helpers."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, translate, when


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in input order, or '' if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
