"""Heavy hitters in one pass with bounded memory (Misra-Gries summaries).

Each partition keeps at most ``k`` counters. After every Arrow batch the batch's
exact counts are merged in; when more than ``k`` keys are held, the (k+1)-th
largest count is subtracted from all and non-positive counters are dropped.
A partition's summary undercounts any key by at most ``n_p / (k + 1)``; the
partition summaries are summed with an ordinary aggregation, so the total
undercount is at most ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_defer.session import work_dir


def _reduce(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summaries(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        n = 0
        for pdf in batches:
            vals = pdf[column].dropna()
            n += len(vals)
            for key, c in vals.value_counts().items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = _reduce(counts, k)
        rows = [(key, c, 0) for key, c in counts.items()]
        rows.append((None, 0, n))
        yield pd.DataFrame(rows, columns=[column, "_count", "_n"])

    return run


def heavy_hitters(df: DataFrame, column: str = "key", support: float = 0.01,
                  error: float = 0.005, k: int | None = None) -> DataFrame:
    """Keys holding at least ``support`` of the non-null values, with estimated counts.

    With ``k`` counters an estimate is low by at most ``N / (k + 1)``. A key is
    reported when its estimate reaches ``support * N - N / (k + 1)``, so no key
    at or above ``support`` is missed. With the default ``k = ceil(2 / error)``
    no key below ``support - error`` is reported and every estimate is within
    ``error * N / 2`` of the exact count.
    """
    k = k or int(-(-2 // error))
    schema = T.StructType([df.schema[column], T.StructField("_count", T.LongType()), T.StructField("_n", T.LongType())])
    path = f"{work_dir(df.sparkSession, 'heavy-hitters')}/summaries"
    df.select(column).mapInPandas(_summaries(column, k), schema).write.parquet(path)  # the only pass over the data
    parts = df.sparkSession.read.schema(schema).parquet(path)
    summed = parts.groupBy(column).agg(F.sum("_count").alias("est_rows"), F.sum("_n").alias("_n"))
    # the grand total is one row, attached by an equi-join on a constant
    total = summed.agg(F.sum("_n").alias("_total")).withColumn("_one", F.lit(1))
    slack = F.col("_total") / F.lit(k + 1)
    return (
        summed.where(F.col(column).isNotNull())
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("est_rows") >= F.col("_total") * F.lit(support) - slack)
        .select(column, F.col("est_rows").cast("bigint").alias("est_rows"))
    )
