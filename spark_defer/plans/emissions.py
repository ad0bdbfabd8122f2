"""Emission jobs over the landed topic: immediate, delayed, both, and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_defer.functions.payload import TEXTS
from spark_defer.functions.timing import DEFAULT_DELAY_MS
from spark_defer.operators import emit
from spark_defer.plans.tables import valid_records


def emit_immediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record, marked, with its original key, timestamp and headers."""
    return emit.emit_now(valid_records(spark, data_dir, texts=("marked",)))


def emit_delayed(spark: SparkSession, data_dir: str, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Each valid record once more at its release time, keyed by content fingerprint."""
    return emit.emit_delayed(valid_records(spark, data_dir), delay_ms)


def emit_twice(spark: SparkSession, data_dir: str, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Both emissions of every valid record, two rows per input."""
    return emit.emit_twice(valid_records(spark, data_dir), delay_ms)


def emit_twice_mark_delayed(spark: SparkSession, data_dir: str,
                            delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Both emissions, with only the delayed copy marked; the first keeps the payload as received."""
    return emit.emit_twice(valid_records(spark, data_dir, texts=TEXTS), delay_ms, mark="delayed", headers=False)
