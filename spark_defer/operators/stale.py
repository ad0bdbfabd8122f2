"""Delayed emissions that bring back outdated data.

While a record is held, newer records of its key may go out. Its delayed emission then puts the old payload back in the
place of the newest one, until the next emission of a record that is at least as new.

A record's successors are the records of its partition and key with a greater offset that arrive before its release. The
greatest offset that has arrived by then tells the newest one, so it can be carried along the time line; no record is ever
paired with its successors. All steps run over slices of a key's rows (:func:`spark_defer.operators.running.running`), so a
key of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_defer.operators.running import running
from spark_defer.session import work_dir
from spark_defer.sources.sinks import write_table

KEYS = ["partition", "key"]
#: Offsets of one slice of a key's rows.
SLICE_OFFSETS = 1_000_000
#: Offsets are longs that are not negative.
OFFSET_BITS = 63


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _overtaken(rows: DataFrame, path: str) -> DataFrame:
    """(partition, key, offset, behind): how many records with a smaller offset arrive only at or after a record's release.

    A topic read in order has none, and then nothing passes the first filter. Elsewhere, a smaller offset differs from a
    greater one in one highest bit, which is 0 there and 1 here, with equal bits above it. Records meet in a group for each
    such bit, where counting along the arrival time is enough.
    """
    def groups(bit: int, at: str, asks: int):
        bits = F.expr(f"filter(sequence(0, {OFFSET_BITS - 1}), b -> (shiftright(offset, b) & 1L) = {bit})")
        parts = F.transform(bits, lambda b: F.struct(b.alias("bit"), F.call_function("shiftright", F.col("offset"), b).alias("above")))
        return [*KEYS, "offset", (-F.col(at)).alias("back_ms"), F.lit(asks).alias("asks"), F.lit(1 - asks).alias("behind"),
                F.inline(parts)]

    late = rows.where("next_arrival_ms < arrival_ms").select(*groups(0, "arrival_ms", 0))
    asking = rows.where("latest_arrival_ms >= release_ms").select(*groups(1, "release_ms", 1))
    # the group's bits above the deciding one, without that bit itself
    met = _written(late.unionByName(asking).withColumn("above", F.expr("shiftright(above, 1)")), path)
    counted = running(met, [*KEYS, "bit", "above"], "back_ms", ["back_ms", "asks"], sums=["behind"]).where("asks = 1")
    return counted.groupBy(*KEYS, "offset").agg(F.sum("running_behind").alias("behind"))


def stale_emissions(records: DataFrame) -> DataFrame:
    """One row for each delayed emission that puts an outdated payload back.

    ``records`` hold partition, offset, key, arrival_ms, release_ms and ``content``, a digest of the emitted payload. Each
    partition and offset comes once, and release_ms is after arrival_ms. Records without a key have no successors.

    ``newer_records`` counts the successors and ``newest_offset`` is the greatest of theirs. ``repaired_ms`` is the time of
    the first emission, at or after the stale one, of a record at least as new as the newest successor; null if none comes.
    """
    out = work_dir(records.sparkSession, "stale-emissions")
    rows = records.where(F.col("key").isNotNull()).select(
        *KEYS, "offset", "arrival_ms", "release_ms", "content", (-F.col("offset")).alias("back"),
        (-F.col("arrival_ms")).alias("_sooner"), F.lit(1).cast("long").alias("n"))
    rows = _written(rows, f"{out}/records")
    # from the greatest offset down: the first arrival among greater offsets
    rows = running(rows, KEYS, "back", ["back"], latest=["_sooner"], slice_ms=SLICE_OFFSETS, own=False)
    rows = rows.withColumn("next_arrival_ms", -F.col("running__sooner")).drop("back", "_sooner", "running__sooner")
    rows = _written(rows, f"{out}/with-next")
    # from the least offset up: the record's place in its key, and the last arrival so far
    rows = running(rows, KEYS, "offset", ["offset"], sums=["n"], latest=["arrival_ms"], slice_ms=SLICE_OFFSETS)
    rows = rows.withColumnsRenamed({"running_n": "place", "running_arrival_ms": "latest_arrival_ms"})
    rows = _written(rows, f"{out}/with-place")

    # along the time line: what has arrived before each release
    newest = F.struct("offset", "content", "release_ms", "next_arrival_ms")
    arrived = F.struct(F.col("arrival_ms").alias("at_ms"), F.lit(1).alias("arrives"), newest.alias("newest"))
    released = F.struct(F.col("release_ms").alias("at_ms"), F.lit(0).alias("arrives"), F.lit(None).alias("newest"))
    events = _written(rows.select(*KEYS, "offset", "content", "release_ms", "place", F.inline(F.array(arrived, released))),
                      f"{out}/events")
    seen = running(events, KEYS, "at_ms", ["at_ms", "arrives"], sums=["arrives"], latest=["newest"]).where("arrives = 0")
    stale = seen.where((F.col("running_newest.offset") > F.col("offset")) & (F.col("running_newest.content") != F.col("content")))

    again = F.when(F.col("running_newest.release_ms") >= F.col("release_ms"), F.col("running_newest.release_ms"))
    behind = F.coalesce("behind", F.lit(0))
    return stale.join(_overtaken(rows, f"{out}/overtaken"), [*KEYS, "offset"], "left").select(
        "partition", "offset", "key", "release_ms",
        (F.col("running_arrives") - F.col("place") + behind).cast("long").alias("newer_records"),
        F.col("running_newest.offset").alias("newest_offset"),
        F.least(again, F.col("running_newest.next_arrival_ms")).alias("repaired_ms"))
