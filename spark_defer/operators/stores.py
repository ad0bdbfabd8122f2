"""The restored state stores as tables: schedule rows and stored payloads.

Rows of the two stores pair on (partition, record_key). Compaction keeps the
pairs with a live payload; the audit lists schedule rows without a payload,
tombstoned payloads and payloads without a schedule row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_defer.sources.sinks import write_table

FINGERPRINT_PATTERN = r"\A[0-9a-f]{64}\z"

NO_PAYLOAD = "no_payload"
TOMBSTONE = "tombstone"
NO_SCHEDULE = "no_schedule"


def pair_stores(schedule: DataFrame, payloads: DataFrame) -> DataFrame:
    """Full outer pairing of schedule rows and payload rows on (partition, record_key)."""
    s = schedule.select("record_key", "partition", "interval_ms", "scheduled_ms", "record_ms",
                        F.lit(True).alias("_has_schedule"))
    p = payloads.select("record_key", "partition", "payload", F.lit(True).alias("_has_payload"))
    return s.join(p, ["record_key", "partition"], "full_outer")


def compact(schedule: DataFrame, payloads: DataFrame) -> DataFrame:
    """One clean pending row per schedule row whose stored payload is live."""
    s = schedule.select("record_key", "partition", "interval_ms", "scheduled_ms", "record_ms")
    p = payloads.where(F.col("payload").isNotNull()).select("record_key", "partition", "payload")
    return s.join(p, ["record_key", "partition"]).select(
        F.col("record_key").alias("fingerprint"),
        "partition",
        F.col("payload").alias("value"),
        F.col("record_ms").alias("ts_ms"),
        "scheduled_ms",
        F.col("interval_ms").alias("delay_ms"),
        (~F.coalesce(F.col("record_key").rlike(FINGERPRINT_PATTERN), F.lit(False))).alias("legacy"),
    )


def orphans(schedule: DataFrame, payloads: DataFrame) -> DataFrame:
    """Store rows that do not pair into a live pending entry, with their kind."""
    paired = pair_stores(schedule, payloads)
    kind = (
        F.when(F.col("_has_payload").isNull(), F.lit(NO_PAYLOAD))
        .when(F.col("_has_schedule").isNull(), F.lit(NO_SCHEDULE))
        .when(F.col("payload").isNull(), F.lit(TOMBSTONE))
    )
    return paired.select("record_key", "partition", kind.alias("kind")).where(F.col("kind").isNotNull())


def cross_partition_keys(schedule: DataFrame, payloads: DataFrame) -> DataFrame:
    """Store keys held by more than one partition's store."""
    pairs = (
        schedule.select("record_key", "partition", F.lit(1).alias("_s"))
        .unionByName(payloads.select("record_key", "partition", F.lit(0).alias("_s")))
    )
    return (
        pairs.groupBy("record_key")
        .agg(
            F.countDistinct("partition").alias("n_partitions"),
            F.array_sort(F.collect_set("partition")).alias("partitions"),
            F.sum("_s").cast("bigint").alias("schedule_rows"),
        )
        .where(F.col("n_partitions") >= 2)
    )


def stored_pending(schedule: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every schedule row with its stored payload (null when missing or tombstoned)."""
    s = schedule.select("record_key", "partition", "interval_ms", "scheduled_ms", "record_ms")
    p = payloads.select("record_key", "partition", "payload")
    return s.join(p, ["record_key", "partition"], "left").select(
        F.col("record_key").alias("fingerprint"), "partition", F.col("payload").alias("value"),
        F.col("record_ms").alias("ts_ms"), "interval_ms", "scheduled_ms",
    )


def store_entries(held: DataFrame) -> DataFrame:
    """Held records as the stores keep them: one entry for each partition and fingerprint, the last write of each.

    ``held`` has the columns of a pending table and ``arrival_us``. The last write is the record with the greatest arrival,
    then the greatest offset. ``held`` in the result counts the records that share the entry.
    """
    last = F.max(F.struct("arrival_us", "offset", "scheduled_ms", "ts_ms", "delay_ms", "value")).alias("_last")
    return held.groupBy("partition", F.col("fingerprint").alias("record_key")).agg(last, F.count(F.lit(1)).alias("held")).select(
        "partition", "record_key", F.col("_last.delay_ms").alias("interval_ms"), "_last.scheduled_ms",
        F.col("_last.ts_ms").alias("record_ms"), F.col("_last.value").alias("payload"), "held")


def write_dumps(held: DataFrame, path: str) -> DataFrame:
    """Write the schedule dump and the payload dump that the service restores from, below ``path``; returns all entries.

    The folders are ``schedule_rows`` and ``stored_payloads``.
    """
    entries = store_entries(held)
    write_table(entries, f"{path}/entries")
    entries = held.sparkSession.read.schema(entries.schema).parquet(f"{path}/entries")
    write_table(entries.select("record_key", "partition", "interval_ms", "scheduled_ms", "record_ms"), f"{path}/schedule_rows")
    write_table(entries.select("record_key", "partition", "payload"), f"{path}/stored_payloads")
    return entries
