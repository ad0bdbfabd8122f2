"""Operational reports over the landed topic: rejects, timing classes, skew, duplicates, load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_defer.functions import timing as t
from spark_defer.functions.headers import header_value
from spark_defer.functions.payload import with_payload
from spark_defer.operators import emit
from spark_defer.operators.heavy import heavy_hitters
from spark_defer.operators.runs import assign_run, run_table
from spark_defer.plans.tables import checked_records, records, table, valid_records
from spark_defer.sources.records import read_topic_table

HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected payloads per reason: rows, distinct offsets and arrival range."""
    rej = checked_records(spark, data_dir, texts=()).where(~F.col("valid"))
    return rej.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("partition", "offset").alias("n_offsets"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
    )


def _bucket(delay_ms) -> F.Column:
    a = t.age_ms()
    return (
        F.when(a < 0, "future").when(a < F.lit(delay_ms), "on_time").when(a == F.lit(delay_ms), "boundary")
        .otherwise("overdue")
    )


def age_bucket_counts(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Daily record counts per timing class: future, on time, at the delay, overdue."""
    r = records(spark, data_dir)
    return r.groupBy(t.utc_date("arrival_ms").alias("day"), _bucket(delay_ms).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def future_timestamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stamped after their own arrival, with the size of the skew and the producer."""
    r = records(spark, data_dir).where(F.col("ts_ms") > F.col("arrival_ms"))
    return r.select("partition", "offset", "key", header_value("headers", "producer").alias("producer"),
                    "ts_ms", "arrival_ms", (F.col("ts_ms") - F.col("arrival_ms")).alias("skew_ms"))


def overdue_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deployment: arriving records, how many were overdue under its delay, future ones, max age."""
    runs = run_table(table(spark, data_dir, "runs"))
    r = records(spark, data_dir).select("arrival_ms", "ts_ms")
    per = assign_run(r, runs).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(t.age_ms() > F.col("delay_ms"), 1).otherwise(0)).alias("n_overdue"),
        F.sum(F.when(t.age_ms() < 0, 1).otherwise(0)).alias("n_future"),
        F.max(t.age_ms()).alias("max_age_ms"),
    )
    return runs.select("run_id").join(per, "run_id", "left").select(
        "run_id",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_overdue", F.lit(0)).cast("bigint").alias("n_overdue"),
        F.coalesce("n_future", F.lit(0)).cast("bigint").alias("n_future"),
        "max_age_ms",
    )


def release_timeline(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Delayed emissions per minute of release time, and how many of them were overdue."""
    v = valid_records(spark, data_dir, texts=())
    return v.groupBy(t.floor_to(t.release_ms(delay_ms=delay_ms), MINUTE_MS).alias("minute_ms")).agg(
        F.count(F.lit(1)).alias("n_releases"),
        F.sum(F.when(t.overdue(delay_ms=delay_ms), 1).otherwise(0)).cast("bigint").alias("n_overdue"),
    )


def release_latency_hourly(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Hold time before the delayed emission, per hour of arrival."""
    v = valid_records(spark, data_dir, texts=()).withColumn("_hold", t.wait_ms(delay_ms=delay_ms))
    return v.groupBy(t.floor_to("arrival_ms", HOUR_MS).alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("_hold").alias("min_hold_ms"),
        F.max("_hold").alias("max_hold_ms"),
        F.avg("_hold").alias("avg_hold_ms"),
    )


def hot_key_profile(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The keys with most records, their share of all records and the partitions holding them."""
    r = records(spark, data_dir).select("key", "partition")
    per_key = r.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("partition")).alias("partitions")
    )
    ranked = per_key.orderBy(F.col("n_rows").desc(), F.col("key").asc_nulls_first()).limit(top)
    total = r.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    w = Window.orderBy(F.col("n_rows").desc(), F.col("key").asc_nulls_first())
    return (
        ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
        .select(
            F.row_number().over(w).cast("int").alias("rank"), "key", "n_rows",
            (F.col("n_rows") / F.col("_total")).alias("share"), "partitions",
        )
    )


def redelivery_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once at the same partition and offset."""
    topic = read_topic_table(spark, f"{data_dir.rstrip('/')}/topic_records.parquet")
    g = topic.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("arrival").alias("n_arrivals"),
        F.min(t.epoch_ms("arrival")).alias("first_arrival_ms"),
        F.max(t.epoch_ms("arrival")).alias("last_arrival_ms"),
    )
    return g.where(F.col("n_rows") > 1).withColumn("gap_ms", F.col("last_arrival_ms") - F.col("first_arrival_ms"))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: equal key, value and timestamp written at more than one offset.

    Rows are grouped by key, ts_ms and the SHA-256 of the value text, so no
    payload goes through that shuffle. Then one payload of each group found is
    fetched and decoded to give its content fingerprint.
    """
    r = records(spark, data_dir).where(F.col("value").isNotNull())
    groups = r.groupBy("key", "ts_ms", F.sha2("value", 256).alias("_vh")).agg(
        F.countDistinct("partition", "offset").alias("n_offsets"),
        F.array_sort(F.collect_set("offset")).alias("offsets"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.min(F.struct("partition", "offset")).alias("_one"),
    ).where(F.col("n_offsets") > 1).select("*", "_one.partition", "_one.offset").drop("_one", "_vh")
    payloads = r.select("partition", "offset", "value").join(groups.select("partition", "offset"), ["partition", "offset"], "left_semi")
    found = groups.join(payloads.dropDuplicates(["partition", "offset"]), ["partition", "offset"])
    return with_payload(found, texts=("fingerprint",)).select(
        "key", "ts_ms", "fingerprint", "n_offsets", "offsets", "first_arrival_ms")


def approx_distinct_fingerprints_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct payload contents per arrival day (HyperLogLog++), with exact row counts."""
    v = valid_records(spark, data_dir, texts=("fingerprint",))
    g = v.groupBy(t.utc_date("arrival_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("fingerprint", rsd).alias("_est")
    )
    return g.select("day", "n_rows", F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("n_rows")).cast("bigint").alias("approx_fingerprints"))


def approx_age_quantiles_hourly(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of arrival age per hour."""
    r = records(spark, data_dir).withColumn("_age", t.age_ms())
    g = r.groupBy(t.floor_to("arrival_ms", HOUR_MS).alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("_age", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select("hour_ms", "n_rows", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


def approx_hot_keys(spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Keys holding at least 1% of keyed records, found in one bounded-memory pass."""
    return heavy_hitters(records(spark, data_dir).select("key"), "key", support, error)


def approx_clock_skew_by_producer(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of timestamp lead over arrival, per producer."""
    r = records(spark, data_dir).select(
        header_value("headers", "producer").alias("producer"), (F.col("ts_ms") - F.col("arrival_ms")).alias("_lead")
    )
    g = r.groupBy("producer").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("_lead") > 0, 1).otherwise(0)).cast("bigint").alias("n_ahead"),
        F.percentile_approx("_lead", [0.5, 0.99], accuracy).alias("_q"),
    )
    return g.select("producer", "n_rows", "n_ahead", F.col("_q")[0].cast("bigint").alias("p50_lead_ms"),
                    F.col("_q")[1].cast("bigint").alias("p99_lead_ms"))


def late_rows_by_producer(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Per producer: records future-stamped, overdue, or without a timestamp."""
    r = records(spark, data_dir).withColumn("producer", header_value("headers", "producer"))
    return r.groupBy("producer").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(t.age_ms() < 0, 1).otherwise(0)).cast("bigint").alias("n_future"),
        F.sum(F.when(t.age_ms() > F.lit(delay_ms), 1).otherwise(0)).cast("bigint").alias("n_overdue"),
        F.sum(F.when(F.col("ts_ms") == -1, 1).otherwise(0)).cast("bigint").alias("n_no_ts"),
    )


def restart_burst_profile(spark: SparkSession, data_dir: str, window_ms: int = 600_000) -> DataFrame:
    """What each restart faced in its first minutes: rows produced during the stop, overdue, redelivered."""
    runs = run_table(table(spark, data_dir, "runs"))
    w = Window.orderBy("start_ms")
    bursts = (
        runs.withColumn("_prev_stop", F.lag("stop_ms").over(w)).withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") > 1)
        .select("run_id", F.col("start_ms").alias("S"), F.col("_prev_stop").alias("P"), "delay_ms")
    )
    r = records(spark, data_dir).select("partition", "offset", "ts_ms", "arrival_ms")
    # candidate rows: arrival inside some burst window, found by an equi-join on minute buckets
    buckets = bursts.select("*", F.explode(F.sequence(F.floor(F.col("S") / MINUTE_MS),
                                                      F.floor((F.col("S") + window_ms - 1) / MINUTE_MS))).alias("_m"))
    inside = (
        r.withColumn("_m", F.floor(F.col("arrival_ms") / MINUTE_MS)).join(buckets, "_m")
        .where((F.col("arrival_ms") >= F.col("S")) & (F.col("arrival_ms") < F.col("S") + window_ms))
    )
    first_seen = r.groupBy("partition", "offset").agg(F.min("arrival_ms").alias("_first"))
    flagged = inside.join(first_seen, ["partition", "offset"], "left")
    per = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when((F.col("ts_ms") >= F.col("P")) & (F.col("ts_ms") < F.col("S")), 1).otherwise(0)).alias("n_from_stop"),
        F.sum(F.when(F.col("arrival_ms") - F.col("ts_ms") > F.col("delay_ms"), 1).otherwise(0)).alias("n_overdue"),
        F.sum(F.when(F.col("_first") < F.col("S"), 1).otherwise(0)).alias("n_redelivered"),
    )
    return bursts.select("run_id").join(per, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", "n_from_stop", "n_overdue", "n_redelivered"]]
    )


def emission_volume_daily(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Output volume per UTC day of emission time and kind: rows, distinct keys, characters."""
    e = emit.emit_twice(valid_records(spark, data_dir), delay_ms, headers=False)
    return e.groupBy(t.utc_date("ts_ms").alias("day"), "emission").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("key").alias("n_keys"),
        F.sum(F.length("value")).cast("bigint").alias("value_chars"),
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload contents that recur: rows, offsets, keys and arrival range per fingerprint."""
    v = valid_records(spark, data_dir, texts=("fingerprint",))
    g = v.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("partition", "offset").alias("n_offsets"),
        F.countDistinct("key").alias("n_keys"),
        F.sum(F.when(F.col("key").isNull(), 1).otherwise(0)).cast("bigint").alias("null_keys"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
    )
    return g.where(F.col("n_rows") >= 2)
