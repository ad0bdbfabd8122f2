"""The pending set: records that have arrived and are not yet re-emitted.

In batch the pending set at an instant is a filter: ``arrival_ms <= t <
release_ms``. Releasing at ``now`` splits a pending table into released rows
(stamped ``now``) and the remaining pending rows. Resuming after a restart
reschedules stored rows from their own timestamps under the current delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_defer.functions.timing import release_ms
from spark_defer.session import work_dir

PENDING_COLUMNS = ["partition", "offset", "fingerprint", "value", "ts_ms", "scheduled_ms", "delay_ms", "release_ms"]


def pending_rows(valid: DataFrame, delay_ms) -> DataFrame:
    """Schedule rows of valid records: fingerprint, marked value, schedule and release."""
    return valid.select(
        "partition", "offset",
        "fingerprint",
        F.col("marked").alias("value"),
        "ts_ms",
        F.col("arrival_ms").alias("scheduled_ms"),
        F.lit(delay_ms).cast("bigint").alias("delay_ms"),
        release_ms(delay_ms=delay_ms).alias("release_ms"),
        "arrival_ms",
    )


def pending_at(valid: DataFrame, as_of_ms: int, delay_ms) -> DataFrame:
    """Records arrived by ``as_of_ms`` and not yet released at that instant."""
    rows = pending_rows(valid, delay_ms)
    return rows.where((F.col("arrival_ms") <= F.lit(as_of_ms)) & (F.lit(as_of_ms) < F.col("release_ms")))


def held_at(topic: DataFrame, as_of_ms: int, delay_ms: int) -> DataFrame:
    """Landed topic rows that are held at an instant, valid or not.

    The conditions compare the stored times with constants, so the scan can skip the rest of the history.
    """
    def instant(ms: int):
        return F.timestamp_millis(F.lit(ms))

    return topic.where((F.col("arrival") < instant(as_of_ms + 1))
                       & ((F.col("ts") >= instant(as_of_ms - delay_ms + 1)) | (F.col("arrival") >= instant(as_of_ms))))


def release_due(pending: DataFrame, now_ms: int):
    """Split a pending table at ``now_ms``: (released emissions, remaining pending rows).

    Released rows are emitted under the fingerprint, stamped ``now_ms``.
    """
    due = F.col("release_ms") <= F.lit(now_ms)
    released = pending.where(due).select(
        *[c for c in pending.columns if c not in ("fingerprint", "value")],
        F.col("fingerprint").alias("key"),
        F.col("value"),
        F.lit(now_ms).cast("bigint").alias("emitted_ms"),
    )
    remaining = pending.where(~due)
    return released, remaining


def resume(stored: DataFrame, now_ms: int, delay_ms: int, active: DataFrame | None = None) -> DataFrame:
    """Reschedule stored pending rows after a restart at ``now_ms`` under ``delay_ms``.

    ``stored`` carries fingerprint, partition, value and ts_ms (the record's own
    timestamp). The stored delay and schedule time are ignored: the release is
    ``max(ts_ms + delay_ms, now_ms + 1)``. Rows whose (partition, fingerprint)
    is in ``active`` (still scheduled in the running process) are left alone.
    """
    rows = stored
    if active is not None:
        rows = rows.join(active.select("partition", "fingerprint").distinct(), ["partition", "fingerprint"], "left_anti")
    return rows.select(
        "fingerprint", "partition", "value", "ts_ms",
        F.lit(now_ms).cast("bigint").alias("scheduled_ms"),
        F.lit(delay_ms).cast("bigint").alias("delay_ms"),
        F.greatest(F.col("ts_ms") + F.lit(delay_ms), F.lit(now_ms + 1)).cast("bigint").alias("release_ms"),
    )


def backlog_by_instant(pending_rows_df: DataFrame, spark, start_ms: int, end_ms: int,
                       step_ms: int = 3_600_000) -> DataFrame:
    """Pending count and distinct fingerprints at every instant of a regular grid.

    A record is held from the first instant at or after its arrival to the last one before its release. Records count
    as one change up and one down, summed along the grid. For fingerprints, each span sets bits in words of 64 instants,
    which are joined by OR per fingerprint and then counted. Instants with nothing pending give 0.
    """
    def instant(ms: str):
        return F.ceil((F.col(ms) - F.lit(start_ms)) / F.lit(step_ms))

    last_instant = (end_ms - start_ms) // step_ms
    spans = pending_rows_df.select(
        "fingerprint", F.greatest(F.lit(0), instant("arrival_ms")).cast("int").alias("a"),
        F.least(F.lit(last_instant), instant("release_ms") - 1).cast("int").alias("b"),
    ).where("a <= b").groupBy("fingerprint", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    path = f"{work_dir(spark, 'backlog')}/spans"
    spans.write.parquet(path)
    spans = spark.read.schema(spans.schema).parquet(path)

    changes = spans.select(F.inline(F.array(F.struct(F.col("a").alias("i"), F.col("n").alias("d")),
                                            F.struct((F.col("b") + 1).alias("i"), (-F.col("n")).alias("d")))))
    changes = changes.groupBy("i").agg(F.sum("d").alias("d"))
    words = spans.select("fingerprint", "a", "b", F.explode(F.expr("sequence(a div 64, b div 64)")).alias("word"))
    bits = F.expr("shiftleft(-1L, cast(greatest(a - 64 * word, 0) as int))"
                  " & shiftrightunsigned(-1L, cast(63 - least(b - 64 * word, 63) as int))")
    held = words.groupBy("fingerprint", "word").agg(F.bit_or(bits).alias("bits"))
    sums = held.groupBy("word").agg(F.array(*[F.sum(F.expr(f"shiftrightunsigned(bits, {k}) & 1L")) for k in range(64)]).alias("sums"))
    distinct = sums.select("word", F.posexplode("sums").alias("k", "f")).select((F.col("word") * 64 + F.col("k")).alias("i"), "f")

    grid = spark.range(last_instant + 1).select(F.col("id").alias("i"))
    return grid.join(changes, "i", "left").join(distinct, "i", "left").select(
        (F.col("i") * step_ms + start_ms).alias("hour_ms"),
        F.coalesce(F.sum("d").over(Window.orderBy("i")), F.lit(0)).cast("bigint").alias("n_pending"),
        F.coalesce("f", F.lit(0)).cast("bigint").alias("n_fingerprints"),
    )
