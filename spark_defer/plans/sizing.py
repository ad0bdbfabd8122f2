"""Audits of the delayed emissions: lag, store size under several delays, missed timers, lost keys and outdated data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_defer.functions import timing as t
from spark_defer.functions.payload import with_payload
from spark_defer.operators import emit
from spark_defer.operators.running import running
from spark_defer.operators.stale import stale_emissions
from spark_defer.plans.jobs import once_per_offset
from spark_defer.plans.tables import records, valid_records
from spark_defer.session import work_dir
from spark_defer.sources.sinks import write_table

DELAYS_MS = (60_000, 3_600_000, 86_400_000)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table that is read more than once, so that payloads are decoded once."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def emission_lag_by_partition(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Exact percentiles of the time between arrival and delayed emission, per input partition.

    Equal lags are counted before they are sorted, so a partition sorts its distinct lags only.
    """
    lag = t.wait_ms(delay_ms=delay_ms).alias("lag_ms")
    counts = valid_records(spark, data_dir, texts=()).groupBy("partition", lag).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("partition")
    ranked = counts.select("partition", "lag_ms", "n", F.sum("n").over(whole).alias("_all"),
                           F.sum("n").over(whole.orderBy("lag_ms")).alias("_upto"))

    def percentile(q: int):
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * q, F.col("lag_ms"))).alias(f"p{q:02d}_lag_ms")

    return ranked.groupBy("partition").agg(
        F.sum("n").alias("n_rows"), F.min("lag_ms").alias("min_lag_ms"), *[percentile(q) for q in (5, 50, 95, 99)],
        F.max("lag_ms").alias("max_lag_ms"))


def delay_sizing(spark: SparkSession, data_dir: str, delays_ms: Sequence[int] = DELAYS_MS) -> DataFrame:
    """The most records and payload bytes that each partition's store holds at once, under each delay.

    Each record adds itself at its arrival and takes itself away at its release; the peaks are those of the running sums.
    """
    held = with_payload(records(spark, data_dir).withColumn("_bytes", F.octet_length("value")), texts=()).where("valid")

    def change(at, delay: int, sign: int):
        return F.struct(F.lit(delay).cast("bigint").alias("delay_ms"), at.alias("at_ms"), F.lit(sign).cast("bigint").alias("rows"),
                        (F.col("_bytes") * sign).cast("bigint").alias("bytes"))

    changes = [c for d in delays_ms for c in (change(F.col("arrival_ms"), d, 1), change(t.release_ms(delay_ms=d), d, -1))]
    per_ms = held.select("partition", F.inline(F.array(*changes))).groupBy("delay_ms", "partition", "at_ms").agg(
        F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    sizes = running(_written(per_ms, "store-changes"), ["delay_ms", "partition"], "at_ms", ["at_ms"], sums=["rows", "bytes"])
    peak = F.max(F.struct(F.col("running_rows"), -F.col("at_ms"))).alias("_peak")
    return sizes.groupBy("delay_ms", "partition").agg(peak, F.max("running_bytes").alias("peak_bytes")).select(
        "delay_ms", "partition", F.col("_peak.running_rows").alias("peak_rows"), (-F.col("_peak.col2")).alias("peak_ms"), "peak_bytes")


def missed_timer_audit(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Records whose delayed emission is lost where equal payloads of a partition share one store entry.

    An arrival fills the entry and the next timer empties it. Of the timers between two arrivals, therefore, the first
    emits and all others miss. Copies of one delivery count once.
    """
    rows = valid_records(spark, data_dir, extra=["arrival"], texts=("fingerprint",)).select(
        "partition", "offset", "arrival", "arrival_ms", "fingerprint", t.release_ms(delay_ms=delay_ms).alias("release_ms"))
    rows = rows.dropDuplicates(["partition", "offset", "arrival"])
    filled = F.struct(F.col("arrival_ms").alias("at_ms"), F.lit(0).alias("timer"), F.lit(1).alias("fills"))
    fired = F.struct(F.col("release_ms").alias("at_ms"), F.lit(1).alias("timer"), F.lit(0).alias("fills"))
    events = _written(rows.select("*", F.inline(F.array(filled, fired))), "store-events")
    entry, order = ["partition", "fingerprint"], ["at_ms", "timer", "arrival", "offset"]
    timers = running(events, entry, "at_ms", order, sums=["fills"]).where("timer = 1")
    since_fill = Window.partitionBy(*entry, "running_fills").orderBy("at_ms", "arrival", "offset")
    return timers.withColumn("_nth", F.row_number().over(since_fill)).withColumn("emptied_ms", F.first("at_ms").over(since_fill)).where(
        "_nth > 1").select("partition", "offset", "arrival_ms", "fingerprint", "release_ms", "emptied_ms")


def delayed_key_restore(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Each delayed emission with the message key of the first emission that it repeats.

    The origin is the latest first emission of the same value that is at least the delay older. Several origins may share
    that time: then the least key is given, or null if one has none, and ``n_keys`` tells how many keys they have.
    """
    output = emit.emit_twice(valid_records(spark, data_dir), delay_ms, headers=False)
    delayed = F.col("emission") == emit.DELAYED
    seen = _written(output.select(
        F.sha2("value", 256).alias("content"), delayed.alias("delayed"), "key",
        F.when(delayed, F.col("ts_ms") - delay_ms).otherwise(F.col("ts_ms")).alias("at_ms")), "emitted")
    firsts = seen.where("NOT delayed").groupBy("content", "at_ms").agg(
        F.countDistinct("key").alias("_named"), F.min("key").alias("_least"), F.max(F.col("key").isNull()).alias("_none"))
    origin = F.struct(
        F.col("at_ms").alias("ts_ms"), F.when(~F.col("_none"), F.col("_least")).alias("key"),
        (F.col("_named") + F.col("_none").cast("int")).alias("n_keys"))
    firsts = firsts.select("content", "at_ms", F.lit(0).alias("delayed"), F.lit(None).cast("string").alias("fingerprint"),
                           F.lit(1).cast("bigint").alias("n"), origin.alias("origin"))
    wanted = seen.where("delayed").groupBy("content", "at_ms", F.col("key").alias("fingerprint")).agg(F.count(F.lit(1)).alias("n"))
    wanted = wanted.select("content", "at_ms", F.lit(1).alias("delayed"), "fingerprint", "n",
                           F.lit(None).cast(firsts.schema["origin"].dataType).alias("origin"))
    both = _written(firsts.unionByName(wanted), "origins")
    found = running(both, ["content"], "at_ms", ["at_ms", "delayed"], latest=["origin"]).where("delayed = 1")
    repeated = found.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))))
    return repeated.select(
        "fingerprint", (F.col("at_ms") + delay_ms).alias("delayed_ts_ms"), F.col("running_origin.key").alias("origin_key"),
        F.col("running_origin.ts_ms").alias("origin_ts_ms"), F.col("running_origin.n_keys").cast("bigint").alias("n_keys"))


def stale_reemissions(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Delayed emissions that put an outdated payload of their key back, and when a newer one takes its place again."""
    valid = with_payload(once_per_offset(spark, data_dir).where(F.col("key").isNotNull()), texts=("marked",)).where("valid")
    return stale_emissions(valid.select("partition", "offset", "key", "arrival_ms", t.release_ms(delay_ms=delay_ms).alias("release_ms"),
                                        F.sha2("marked", 256).alias("content")))
