"""The service as it runs in production: a stream clocked by the wall clock.

Arrival is the time at which a micro-batch reads a record. The immediate emission leaves in that micro-batch, and so does
the delayed emission of a record that is overdue on arrival. All other records are held in checkpointed state until they
are due (:mod:`spark_defer.streaming.hold`), and come out then even if no new input arrives. Records still held when the
stream stops come out after its restart on the same checkpoint.

Output columns: partition, offset, emission, key, value, ts_ms, headers and due_ms. ``ts_ms`` of a delayed emission is the
time at which it was released, never before ``due_ms``, the time at which it fell due; for immediate emissions ``ts_ms`` is
the record's own timestamp and ``due_ms`` is null.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spark_defer.functions.payload import with_payload
from spark_defer.functions.timing import DEFAULT_DELAY_MS, MIN_WAIT_MS, release_ms
from spark_defer.operators import emit
from spark_defer.sources.records import HEADERS_TYPE
from spark_defer.streaming.hold import held

OUTPUT = ["partition", "offset", "emission", "key", "value", "ts_ms", "headers", "due_ms"]
SLOT_MS = 1_000


def live_emissions(records: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, shards: int = 8) -> DataFrame:
    """Both emissions of a stream of records (partition, offset, key, value, ts_ms, headers)."""
    arrived = records.withColumn("arrival_ms", F.unix_millis(F.current_timestamp()))
    valid = with_payload(arrived).where("valid").withColumn("due_ms", release_ms(delay_ms=delay_ms))
    overdue = F.col("due_ms") <= F.col("arrival_ms") + MIN_WAIT_MS
    none = F.lit(None)
    first = F.struct(F.lit(emit.FIRST).alias("emission"), "key", F.col("marked").alias("value"), "ts_ms", "headers",
                     none.cast("long").alias("due_ms"))
    delayed = F.struct(F.lit(emit.DELAYED).alias("emission"), F.col("fingerprint").alias("key"), F.col("marked").alias("value"),
                       F.col("due_ms").alias("ts_ms"), none.cast(HEADERS_TYPE).alias("headers"), "due_ms")
    at_once = valid.select("partition", "offset", F.inline(F.when(overdue, F.array(first, delayed)).otherwise(F.array(first))))
    waiting = valid.where(~overdue).select(
        F.lit("topic").alias("source"), "partition", "offset", F.col("fingerprint").alias("key"),
        F.col("marked").alias("value"), F.col("ts_ms").alias("record_ms"), F.col("due_ms").alias("release_ms"))
    later = held(waiting, SLOT_MS, shards, live=True).select(
        "partition", "offset", F.lit(emit.DELAYED).alias("emission"), "key", "value", F.col("fired_ms").alias("ts_ms"),
        none.cast(HEADERS_TYPE).alias("headers"), F.col("release_ms").alias("due_ms"))
    return at_once.select(*OUTPUT).unionByName(later)


class LiveJob:
    """A live emission stream with an exactly-once folder sink and its checkpoint below ``work``.

    In production, ``start()`` it and await its termination. ``run_until`` serves bounded runs.
    """

    def __init__(self, spark: SparkSession, records: DataFrame, work: str, delay_ms: int = DEFAULT_DELAY_MS, shards: int = 8):
        self.spark, self.work = spark, work
        self.emissions = live_emissions(records, delay_ms, shards)

    def start(self) -> StreamingQuery:
        writer = self.emissions.writeStream.format("parquet").option("path", f"{self.work}/output")
        return (writer.option("checkpointLocation", f"{self.work}/checkpoint").outputMode("append")
                .trigger(processingTime="1 second").start())

    def run_until(self, reached: Callable[[StreamingQuery], bool], deadline_s: float = 120) -> LiveJob:
        """Run until ``reached``, asked once a second, says so, or fail at the deadline.

        A live stream has no end, and its timers make micro-batches without input, so there is nothing to wait out.
        """
        query, end = self.start(), time.monotonic() + deadline_s
        try:
            while not reached(query):
                if query.exception():
                    raise query.exception()
                if time.monotonic() > end:
                    raise TimeoutError(f"the live stream did not get there within {deadline_s} seconds")
                time.sleep(1)
        finally:
            query.stop()
        return self

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.emissions.schema).parquet(f"{self.work}/output")


def caught_up(query: StreamingQuery) -> bool:
    """Whether the last micro-batch found no new input after others had finished."""
    last = query.lastProgress
    return bool(last) and last["batchId"] > 0 and last["numInputRows"] == 0
