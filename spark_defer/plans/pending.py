"""Pending-set jobs: snapshots, releases, backlog, coalescing and the hourly pending merge."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_defer.functions import timing as t
from spark_defer.operators import coalesce, emit, pending, pending_table
from spark_defer.plans.tables import held_records, topic, valid_records
from spark_defer.session import work_dir
from spark_defer.sources.records import HEADERS_TYPE
from spark_defer.sources.sinks import write_table

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def utc_ms(text: str) -> int:
    """Epoch ms of an ISO date-time read as UTC."""
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


SNAPSHOT_AT = utc_ms("2026-03-12T12:00:00")
SPAN_START = utc_ms("2026-03-02T00:00:00")
SPAN_END = utc_ms("2026-03-16T00:00:00")


def pending_snapshot(spark: SparkSession, data_dir: str, as_of_ms: int = SNAPSHOT_AT,
                     delay_ms: int = DAY_MS) -> DataFrame:
    """Records arrived and not yet re-emitted at an instant, with their schedule rows."""
    return pending.pending_at(held_records(spark, data_dir, as_of_ms, delay_ms), as_of_ms, delay_ms).select(*pending.PENDING_COLUMNS)


def release_due(spark: SparkSession, data_dir: str, as_of_ms: int = SNAPSHOT_AT,
                delay_ms: int = DAY_MS, after_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Release the pending rows due ``after_ms`` later; write emissions and the remaining pending table."""
    now = as_of_ms + after_ms
    snap = pending.pending_at(held_records(spark, data_dir, as_of_ms, delay_ms), as_of_ms, delay_ms).select(*pending.PENDING_COLUMNS)
    released, remaining = pending.release_due(snap, now)
    out = work_dir(spark, "release-due")
    write_table(released.select("partition", "offset", "key", "value", "release_ms", "emitted_ms"), f"{out}/emissions")
    write_table(remaining, f"{out}/pending")
    rel = spark.read.parquet(f"{out}/emissions").withColumn("status", F.lit("released"))
    rem = spark.read.parquet(f"{out}/pending").select(
        "partition", "offset", F.col("fingerprint").alias("key"), "value", "release_ms",
        F.lit("remaining").alias("status"), F.lit(None).cast("bigint").alias("emitted_ms"),
    )
    cols = ["partition", "offset", "key", "value", "release_ms", "status", "emitted_ms"]
    return rel.select(*cols).unionByName(rem.select(*cols))


def pending_by_partition(spark: SparkSession, data_dir: str, as_of_ms: int = SNAPSHOT_AT,
                         delay_ms: int = DAY_MS) -> DataFrame:
    """Pending backlog per input partition: count, distinct contents, oldest record, next and last release."""
    snap = pending.pending_at(held_records(spark, data_dir, as_of_ms, delay_ms), as_of_ms, delay_ms)
    return snap.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.countDistinct("fingerprint").alias("distinct_fingerprints"),
        F.min("ts_ms").alias("oldest_ts_ms"),
        F.min("release_ms").alias("next_release_ms"),
        F.max("release_ms").alias("last_release_ms"),
    )


def pending_oldest_top100(spark: SparkSession, data_dir: str, as_of_ms: int = SNAPSHOT_AT,
                          delay_ms: int = DAY_MS, top: int = 100) -> DataFrame:
    """The oldest records still pending at an instant (a top-k, taken per task then merged)."""
    snap = pending.pending_at(held_records(spark, data_dir, as_of_ms, delay_ms), as_of_ms, delay_ms)
    order = [F.col("ts_ms").asc(), F.col("partition").asc(), F.col("offset").asc(), F.col("arrival_ms").asc()]
    top_rows = snap.select("partition", "offset", "fingerprint", "ts_ms", "arrival_ms", "release_ms").orderBy(*order).limit(top)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def pending_backlog_hourly(spark: SparkSession, data_dir: str, start_ms: int = SPAN_START,
                           end_ms: int = SPAN_END, delay_ms: int = DAY_MS) -> DataFrame:
    """Records held, and distinct contents held, at every whole hour of the span."""
    rows = pending.pending_rows(valid_records(spark, data_dir), delay_ms)
    return pending.backlog_by_instant(rows, spark, start_ms, end_ms, HOUR_MS)


def _cycle_input(spark: SparkSession, data_dir: str, delay_ms: int) -> DataFrame:
    v = valid_records(spark, data_dir)
    return v.select("fingerprint", "partition", "offset", "key", "arrival_ms", "ts_ms", "headers",
                    F.col("marked").alias("value"), t.release_ms(delay_ms=delay_ms).alias("release_ms"))


def _written(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rows written and read back, so that their payloads are decoded once however often they are read."""
    path = f"{work_dir(spark, 'decoded')}/rows"
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def pending_coalesce(spark: SparkSession, data_dir: str, delay_ms: int = HOUR_MS) -> DataFrame:
    """One pending entry per fingerprint cycle: last write wins, the earliest release empties it."""
    c = coalesce.cycles(_written(spark, _cycle_input(spark, data_dir, delay_ms).drop("key", "ts_ms", "headers")))
    return c.select("fingerprint", "cycle_no", "members", "first_arrival_ms", "release_ms", "partition", "offset", "value")


def emit_twice_coalesce(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Every record emitted at once; each duplicate cycle emitted once more at its release."""
    rows = _written(spark, _cycle_input(spark, data_dir, delay_ms))
    first = rows.select("partition", "offset", F.lit(emit.FIRST).alias("emission"), "key", "value", "ts_ms", "headers")
    c = coalesce.cycles(rows)
    delayed = c.select("partition", "offset", F.lit(emit.DELAYED).alias("emission"), F.col("fingerprint").alias("key"),
                       "value", F.col("release_ms").alias("ts_ms"), F.lit(None).cast(HEADERS_TYPE).alias("headers"))
    return first.unionByName(delayed)


def coalesce_savings(spark: SparkSession, data_dir: str, delay_ms: int = HOUR_MS) -> DataFrame:
    """Per recurring payload: records against delayed emissions when coalescing."""
    c = coalesce.cycles(_cycle_input(spark, data_dir, delay_ms), carry=())
    g = c.groupBy("fingerprint").agg(F.sum("members").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_cycles"))
    return g.where(F.col("n_rows") >= 2).withColumn("saved", F.col("n_rows") - F.col("n_cycles"))


def merged_table(spark: SparkSession, rows: DataFrame, until_ms: int, every_ms: int) -> str:
    """A new stored pending table with all hours up to an instant merged into it, ``every_ms`` of them at a time."""
    out = work_dir(spark, "pending-table")
    period = F.floor(F.col("arrival_ms") / F.lit(every_ms)).cast("bigint").alias("period")
    write_table(rows.where(F.col("arrival_ms") < until_ms).select("*", period), f"{out}/arrivals", partitionBy="period")
    arrivals = spark.read.schema(T.StructType([*rows.schema, T.StructField("period", T.LongType())])).parquet(f"{out}/arrivals")
    for (number,) in arrivals.select("period").distinct().orderBy("period").collect():
        end = min((number + 1) * every_ms, until_ms)
        pending_table.merge_hours(spark, f"{out}/table", arrivals.where(F.col("period") == number), end)
    return f"{out}/table"


def pending_table_merge(spark: SparkSession, data_dir: str, as_of_ms: int = SNAPSHOT_AT, delay_ms: int = DAY_MS,
                        every_ms: int = 4 * DAY_MS) -> DataFrame:
    """The stored pending table after merging every hourly arrival batch up to an instant."""
    path = merged_table(spark, _cycle_input(spark, data_dir, delay_ms).drop("key", "headers"), as_of_ms, every_ms)
    return pending_table.table_at(spark, path, as_of_ms).select("fingerprint", "value", "ts_ms", "release_ms", "members")


def pending_table_merge_history(spark: SparkSession, data_dir: str, delay_ms: int = DAY_MS, every_ms: int = 4 * DAY_MS) -> DataFrame:
    """Every state of every entry of the stored pending table, with the hours after which it stood there."""
    last = topic(spark, data_dir).agg(F.unix_millis(F.max("arrival"))).first()[0]
    end = 0 if last is None else (last // HOUR_MS + 1) * HOUR_MS
    path = merged_table(spark, _cycle_input(spark, data_dir, delay_ms).drop("key", "headers"), end, every_ms)
    return pending_table.history(spark, path, end).select(
        "fingerprint", "from_ms", "until_ms", "value", "ts_ms", "release_ms", "members")
