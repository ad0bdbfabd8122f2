"""Loading the landed tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_defer.functions.payload import with_payload
from spark_defer.operators.pending import held_at
from spark_defer.sources.records import read_topic_table, to_records

#: What emissions and pending entries carry of a payload.
EMITTED = ("fingerprint", "marked")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic as it was written."""
    return read_topic_table(spark, f"{data_dir.rstrip('/')}/topic_records.parquet")


def records(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """The landed topic in the record shape, every row kept (plus any ``extra`` columns)."""
    return to_records(topic(spark, data_dir), extra)


def checked_records(spark: SparkSession, data_dir: str, extra=(), texts: tuple[str, ...] = EMITTED) -> DataFrame:
    """Records with their payload decoded: reason, root_type, valid and the wanted texts."""
    return with_payload(records(spark, data_dir, extra), texts=texts)


def valid_records(spark: SparkSession, data_dir: str, extra=(), texts: tuple[str, ...] = EMITTED) -> DataFrame:
    """Records whose payload passes validation, with the wanted texts."""
    return checked_records(spark, data_dir, extra, texts).filter("valid")


def held_records(spark: SparkSession, data_dir: str, as_of_ms: int, delay_ms: int) -> DataFrame:
    """Valid records held at an instant; all others are left out by the scan, before any payload is decoded."""
    return with_payload(to_records(held_at(topic(spark, data_dir), as_of_ms, delay_ms)), texts=EMITTED).filter("valid")
