"""Record header lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def header_value(headers="headers", name: str = "producer") -> Column:
    """Value of the first header whose key is exactly ``name``; null if none or no headers."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.get(F.filter(h, lambda x: x["key"] == F.lit(name)), 0)["value"]
