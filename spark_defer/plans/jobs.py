"""Batch jobs that write tables: backfill, quarantine, idempotent re-emission, merges, sinks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.functions import timing as t
from spark_defer.functions.payload import with_payload
from spark_defer.operators import emit, merge
from spark_defer.operators.dedup import first_delivery
from spark_defer.operators.runs import assign_run, release_across_restarts as follow_restarts, run_table
from spark_defer.plans.tables import checked_records, records, table, valid_records
from spark_defer.session import checkpoint_root, work_dir
from spark_defer.sources.records import read_topic_table, to_records
from spark_defer.sources.sinks import (EMISSION_RECORD_SCHEMA, keyed_records, read_written,
                                       write_stream, write_table)

QUARANTINE_COLUMNS = ["partition", "offset", "arrival_ms", "key", "value", "reason"]


def _topic_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/topic_records.parquet"


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows with their reason to a quarantine table and valid rows on; returns the quarantine."""
    checked = checked_records(spark, data_dir, texts=())
    out = work_dir(spark, "quarantine")
    # decode once, then fan out to both tables
    write_table(checked.drop("root_type"), f"{out}/_checked")
    c = spark.read.parquet(f"{out}/_checked")
    write_table(c.where(~F.col("valid")).select(*QUARANTINE_COLUMNS), f"{out}/quarantine")
    write_table(c.where(F.col("valid")).select("partition", "offset", "key", "value", "ts_ms", "arrival_ms", "headers"),
                f"{out}/valid")
    return spark.read.parquet(f"{out}/quarantine")


def output_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of a job's lasting output, one for each input."""
    place = data_dir.rstrip("/")
    digest = hashlib.sha256(place.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/{place.rpartition('/')[2]}-{digest}"


def batch_reemit_backfill(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Both emissions of every landed record under a fixed delay; rejects quarantined.

    The tables ``emissions`` and ``quarantine`` lie in a folder of their own for each input (:func:`output_folder`). A rerun
    over the same input takes their place for all readers and leaves those of other inputs alone.
    """
    checked = checked_records(spark, data_dir)
    decoded = f"{work_dir(spark, 'backfill-decoded')}/checked"
    write_table(checked, decoded)
    c = spark.read.schema(checked.schema).parquet(decoded)
    out = output_folder(spark, "backfill", data_dir)
    merge.replace(c.where(~F.col("valid")).select(*QUARANTINE_COLUMNS), spark, f"{out}/quarantine")
    return merge.replace(emit.emit_twice(c.where(F.col("valid")), delay_ms), spark, f"{out}/emissions")


def reemit_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both emissions of every record under the delay of the run it arrived in."""
    runs = run_table(table(spark, data_dir, "runs"))
    in_run = with_payload(assign_run(records(spark, data_dir), runs)).where("valid")
    return emit.emit_twice(in_run, F.col("delay_ms"), keep=("run_id", "partition", "offset"), headers=False)


def once_per_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records with at-least-once repeats removed: the earliest delivery of each offset."""
    topic = read_topic_table(spark, _topic_path(data_dir))
    return to_records(first_delivery(topic, order="arrival"))


def reemit_once_per_offset(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Both emissions of each (partition, offset) once, from its earliest delivery."""
    valid = with_payload(once_per_offset(spark, data_dir)).where("valid")
    return emit.emit_twice(valid, delay_ms, headers=False)


EMISSION_TABLE_KEYS = ["partition", "offset", "emission"]


def emission_table_merge(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS,
                         passes: int = 2) -> DataFrame:
    """Keep an emissions table current by upserting each arrival day's emissions, twice over.

    Per key (partition, offset, emission) the row from the delivery with the
    least arrival wins, whatever the merge order, so reruns and redeliveries
    replace rows instead of adding them.
    """
    valid = valid_records(spark, data_dir, extra=[F.col("arrival").alias("_arrival")])
    valid = valid.select("partition", "offset", "key", "fingerprint", "marked", "ts_ms", "arrival_ms", "_arrival",
                         F.floor(F.col("_arrival").cast("long") / 86400).cast("bigint").alias("_day"))
    out = work_dir(spark, "emission-table")
    write_table(valid, f"{out}/_by_day", partitionBy="_day")
    staged = spark.read.schema(valid.schema).parquet(f"{out}/_by_day")
    days = [r[0] for r in staged.select("_day").distinct().orderBy("_day").collect()]

    def emissions(records: DataFrame) -> DataFrame:
        return emit.emit_twice(records, delay_ms, keep=("partition", "offset", "_arrival"), headers=False)

    path = f"{out}/table"
    for _ in range(passes):
        for d in days:
            merge.merge_into(spark, path, emissions(staged.where(F.col("_day") == d)), EMISSION_TABLE_KEYS, ["_arrival"])
    found = merge.merged(spark, path, emissions(staged).schema, EMISSION_TABLE_KEYS, ["_arrival"])
    return found.select("partition", "offset", "emission", "key", "value", "ts_ms")


def release_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record followed through the recorded stops and restarts to its actual release."""
    runs = run_table(table(spark, data_dir, "runs"))
    valid = with_payload(assign_run(records(spark, data_dir).drop("key", "headers"), runs), texts=()).where("valid")
    valid = valid.select("partition", "offset", "ts_ms", "arrival_ms", "run_id", "delay_ms")
    followed = follow_restarts(valid, runs)
    return followed.select("partition", "offset", "arrival_ms", "arrival_run", "release_run", "resumes", "release_ms")


def sink_roundtrip(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Write both emissions through a checkpointed folder sink, restart it, and read the folder back."""
    out = work_dir(spark, "sink")
    stream = to_records(read_topic_table(spark, _topic_path(data_dir), streaming=True))
    emissions = keyed_records(emit.emit_twice(with_payload(stream).where("valid"), delay_ms))
    for _ in range(2):  # the second start finds nothing new and must add no rows
        q = write_stream(emissions, f"{out}/records", f"{out}/checkpoint")
        q.awaitTermination()
    return read_written(spark, f"{out}/records", EMISSION_RECORD_SCHEMA)
