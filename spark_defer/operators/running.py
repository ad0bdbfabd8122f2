"""Running totals and latest values over time for keys of any size.

A plain window puts all rows of one key into one task. Here every key's rows are cut into time slices. Each slice is
summed up first, the few slice results are carried forward, and the rows are then finished slice by slice in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def running(rows: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], sums: Sequence[str] = (),
            latest: Sequence[str] = (), slice_ms: int = HOUR_MS, own: bool = True) -> DataFrame:
    """Add ``running_<name>`` for each named column, taken over all rows of the key up to and including the row.

    With ``own=False`` the row itself is left out, and a value without any row before it is null (a sum is 0).

    ``sums`` are added up. ``latest`` gives the greatest value so far.
    ``order`` sorts the rows of a key and begins with ``time``. Keys and times are never null. ``rows`` is read twice, so
    it should be a written table.
    """
    sliced = rows.withColumn("_slice", F.floor(F.col(time) / F.lit(slice_ms)))
    place = [*keys, "_slice"]
    totals = sliced.groupBy(*place).agg(*[F.sum(c).alias(f"_{c}") for c in sums], *[F.max(c).alias(f"_{c}") for c in latest])
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*place, *[F.sum(f"_{c}").over(earlier).alias(f"_{c}") for c in sums],
                            *[F.max(f"_{c}").over(earlier).alias(f"_{c}") for c in latest])
    within = Window.partitionBy(*place).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    return sliced.join(carried, place).select(
        *rows.columns,
        *[(F.coalesce(f"_{c}", F.lit(0)) + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"running_{c}") for c in sums],
        *[F.greatest(F.max(c).over(within), F.col(f"_{c}")).alias(f"running_{c}") for c in latest],
    )
