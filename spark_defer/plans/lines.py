"""Jobs over bulk-loaded key:json lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.functions.payload import with_payload
from spark_defer.functions.timing import DEFAULT_DELAY_MS
from spark_defer.operators import emit
from spark_defer.plans.pending import utc_ms
from spark_defer.plans.tables import EMITTED, table
from spark_defer.session import work_dir
from spark_defer.sources.keyed_lines import split_keyed_lines, with_line_parts
from spark_defer.sources.sinks import write_table

LOAD_AT = utc_ms("2026-03-16T00:00:00")
NO_SEPARATOR = "no_separator"


def source_keyed_lines(spark: SparkSession, data_dir: str, ts_ms: int = LOAD_AT) -> DataFrame:
    """Landed key:json lines split at the first colon, with the supplied load time."""
    return split_keyed_lines(table(spark, data_dir, "keyed_lines"), ts_ms)


def checked_lines(lines: DataFrame, texts: tuple[str, ...] = ()) -> DataFrame:
    """Lines with their split parts, payload check and wanted texts; ``reason`` names why a line is rejected."""
    parts = with_line_parts(lines)
    payload = F.when(F.col("has_separator") & ~F.col("skipped"), F.col("value"))
    checked = with_payload(parts.withColumn("_v", payload), "_v", texts)
    return checked.withColumn(
        "reason",
        F.when(F.col("skipped"), F.lit(None)).when(~F.col("has_separator"), F.lit(NO_SEPARATOR)).otherwise(F.col("reason")),
    )


def keyed_lines_outcome_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dropped file: lines skipped, without separator, with a rejected payload, and valid."""
    c = checked_lines(table(spark, data_dir, "keyed_lines"))
    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(F.col("skipped")).alias("n_skipped"),
        count_if(~F.col("skipped") & ~F.col("has_separator")).alias("n_no_separator"),
        count_if(~F.col("skipped") & F.col("has_separator") & F.col("reason").isNotNull()).alias("n_rejected"),
        count_if(~F.col("skipped") & F.col("reason").isNull()).alias("n_valid"),
    )


def load_lines(spark: SparkSession, lines: DataFrame, ts_ms: int = LOAD_AT,
               delay_ms: int = DEFAULT_DELAY_MS, out: str | None = None) -> DataFrame:
    """Bulk-load lines: quarantine rejected lines, emit each valid line twice; returns the emissions.

    ``lines`` holds (file_name, line_no, line). The load time is both the
    records' timestamp and their arrival.
    """
    checked = checked_lines(lines, EMITTED).where(~F.col("skipped")).select(
        "file_name", "line_no", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason", "key", *EMITTED)
    out = out or work_dir(spark, "keyed-lines-load")
    # decode once, then fan out to both tables
    write_table(checked, f"{out}/_checked")
    c = spark.read.schema(checked.schema).parquet(f"{out}/_checked")
    write_table(c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"), f"{out}/quarantine")
    valid = c.where(F.col("reason").isNull()).withColumn("ts_ms", F.lit(ts_ms).cast("bigint")).withColumn(
        "arrival_ms", F.lit(ts_ms).cast("bigint"))
    emissions = emit.emit_twice(valid, delay_ms, keep=("file_name", "line_no"), headers=False)
    write_table(emissions, f"{out}/emissions")
    return spark.read.parquet(f"{out}/emissions")
