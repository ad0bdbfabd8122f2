"""At-least-once input made idempotent: one delivery per (partition, offset)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(records: DataFrame, keys=("partition", "offset"), order: str = "arrival_ms",
                   tie: str | None = None) -> DataFrame:
    """Keep, per key, the delivery with the least ``order`` value.

    Implemented as a min over a struct led by the ordering column, which Spark
    aggregates partially before the shuffle, so a key repeated many times
    moves as one row per map task.
    """
    rest = [c for c in records.columns if c not in keys and c != order]
    lead = [order] + ([tie] if tie else [])
    rest = [c for c in rest if c not in lead]
    best = F.min(F.struct(*[F.col(c) for c in lead], *[F.col(c) for c in rest])).alias("_best")
    return records.groupBy(*keys).agg(best).select(*keys, *[F.col("_best." + c).alias(c) for c in lead + rest]).select(
        *records.columns
    )
