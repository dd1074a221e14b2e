"""GTF attribute expressions: ``key "value";`` pairs in the ninth field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def attribute(attributes: Column, key: str) -> Column:
    """The quoted value of the first ``key "value"`` pair, or null when the key is absent."""
    pattern = rf'(?:^|;)\s*{key}\s+"([^"]*)"'
    return F.when(attributes.rlike(pattern), F.regexp_extract(attributes, pattern, 1))
