"""A stored pending table of coalesced payloads, kept up by merging arrival batches of whole hours.

After the hour that ends at H, the table holds one entry for each fingerprint with a cycle open beyond H (the rule is in
:mod:`spark_defer.operators.coalesce`): the last member's value and timestamp, the cycle's release and its members so far.

The table is stored as the log of its entries. A merge appends the entries that its hours opened or changed, each with the
end of the hour from which it holds, and writes nothing else. An entry is gone once a later one of its fingerprint is in the
log, or at the end of the hour in which it is released. So every state that the table ever had can be read back, readers
always see whole merges, and a merge that is repeated appends nothing.

A late copy may release an entry at once. It is then logged with a release that has passed, and hides the entries before it.
``hides_ms`` is the latest release of a cycle's entries so far: at a later time none of them needs to be read.

A merge may take one hour or any number of them; the log is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_defer.operators import merge
from spark_defer.operators.coalesce import HOUR_MS, hourly_parts, with_member
from spark_defer.session import work_dir
from spark_defer.sources.sinks import write_table

LOG = "fingerprint STRING, from_ms LONG, value STRING, ts_ms LONG, release_ms LONG, members LONG, hides_ms LONG"


def hour_end(ms: Column) -> Column:
    """The end of the first hour that ends at or after a time."""
    return (F.ceil(ms / F.lit(HOUR_MS)) * HOUR_MS).cast("long")


def log(spark: SparkSession, path: str) -> DataFrame:
    """All entries that the table ever had."""
    return merge.log(spark, path, LOG)


def table_at(spark: SparkSession, path: str, at_ms: int) -> DataFrame:
    """The table as it stood after the hour that ends at ``at_ms``."""
    read = log(spark, path).where((F.col("from_ms") <= at_ms) & (F.col("hides_ms") > at_ms))
    newest = read.groupBy("fingerprint").agg(F.max("from_ms").alias("from_ms"))
    return read.where(F.col("release_ms") > at_ms).join(newest, ["fingerprint", "from_ms"])


def history(spark: SparkSession, path: str, last_ms: int) -> DataFrame:
    """Every entry with ``until_ms``, the end of the first hour after which it was gone; null if after no hour up to ``last_ms``."""
    # an hour may release one entry and leave another open, which holds on
    following = F.lead("from_ms").over(Window.partitionBy("fingerprint").orderBy("from_ms", "release_ms"))
    until = F.least(following, hour_end(F.col("release_ms")))
    return log(spark, path).withColumn("until_ms", F.when(until <= last_ms, until)).where("release_ms > from_ms")


def merge_hours(spark: SparkSession, path: str, rows: DataFrame, until_ms: int) -> None:
    """Merge the hours that ``rows`` add up to ``until_ms`` (the end of an hour) into the table.

    ``rows`` holds fingerprint, partition, offset, arrival_ms, ts_ms, release_ms and value. It is read twice,
    so it should be a written table. Hours up to the table's last change are merged already, and rows of theirs are passed over.
    """
    start = log(spark, path).agg(F.max("from_ms")).first()[0]
    rows = rows.where(F.col("arrival_ms") < until_ms)
    member = F.struct("partition", "offset", "value", "ts_ms")
    if start is not None:
        rows = rows.where(F.col("arrival_ms") >= start)
    moments = rows.groupBy(F.col("fingerprint").alias("key"), F.col("arrival_ms").alias("arrival")).agg(
        F.min("release_ms").alias("release"), F.count(F.lit(1)).alias("members"), F.lit(1).cast("long").alias("opened"))
    members = rows.select(F.col("fingerprint").alias("key"), F.col("arrival_ms").alias("arrival"), member.alias("last"))
    out, hidden = work_dir(spark, "merge"), spark.createDataFrame([], "key string, hides_ms long")
    write_table(moments, f"{out}/moments")
    if start is not None:
        # an open entry goes on as if all its members had arrived just before the hour from which it holds
        touched = spark.read.parquet(f"{out}/moments").select(F.col("key").alias("fingerprint")).distinct()
        held = table_at(spark, path, start).join(touched, "fingerprint", "left_semi")
        write_table(held, f"{out}/held")
        held = spark.read.schema(held.schema).parquet(f"{out}/held")
        hidden = held.select(F.col("fingerprint").alias("key"), "hides_ms")
        held = held.select(
            F.col("fingerprint").alias("key"), (F.col("from_ms") - 1).alias("arrival"), F.col("release_ms").alias("release"),
            "members", F.lit(1).cast("long").alias("opened"),
            F.struct(F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), "value", "ts_ms").alias("last"))
        members = members.unionByName(held.select("key", "arrival", "last"))
        write_table(held.drop("last"), f"{out}/moments", mode="append")
    moments = spark.read.schema(moments.schema).parquet(f"{out}/moments")
    so_far = Window.partitionBy("key", "cycle_no").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    # a key's first cycle is the one that was open before
    hides = F.greatest("release", F.when(F.col("cycle_no") == 1, F.col("hides_ms")))
    entries = hourly_parts(moments).join(hidden, "key", "left").select(
        "key", F.max(hides).over(so_far).alias("hides_ms"), ((F.col("hour") + 1) * HOUR_MS).alias("from_ms"), F.min("release").over(so_far).alias("release_ms"),
        F.sum("members").over(so_far).alias("members"), F.col("last_arrival").alias("arrival"))
    entries = entries.where(F.col("hides_ms") > F.col("from_ms"))
    if start is not None:
        entries = entries.where(F.col("from_ms") > start)
    entries = with_member(entries, members, F.max).select(
        F.col("key").alias("fingerprint"), "from_ms", "last.value", "last.ts_ms", "release_ms", "members", "hides_ms")
    merge.commit(entries, spark, path)
