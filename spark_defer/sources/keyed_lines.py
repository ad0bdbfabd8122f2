"""Bulk files of ``key:json`` lines.

Each line is a message key, a colon, then the JSON payload; it is split at the
first colon only. The text ``null`` as a key means no key. Files carry no
timestamps, so the loader supplies one. One trailing carriage return and a
leading byte-order mark are dropped; blank lines and ``#`` comments are
skipped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def with_line_parts(lines: DataFrame, line: str = "line", null_key: str | None = "null") -> DataFrame:
    """Add ``text`` (cleaned), ``skipped``, ``has_separator``, ``key`` and ``value``."""
    c = F.col(line)
    # one trailing carriage return, then one leading byte-order mark
    no_cr = F.when(c.endswith("\r"), F.expr(f"substring(`{line}`, 1, length(`{line}`) - 1)")).otherwise(c)
    d = lines.withColumn("_t", no_cr)
    d = d.withColumn("_t", F.when(F.col("_t").startswith(BOM), F.expr("substring(_t, 2)")).otherwise(F.col("_t")))
    d = d.withColumn("skipped", (F.col("_t") == "") | F.col("_t").startswith("#"))
    d = d.withColumn("has_separator", F.instr(F.col("_t"), ":") > 0)
    raw_key = F.substring_index(F.col("_t"), ":", 1)
    key = raw_key if null_key is None else F.when(raw_key == F.lit(null_key), F.lit(None)).otherwise(raw_key)
    d = d.withColumn("key", F.when(F.col("has_separator"), key))
    d = d.withColumn("value", F.when(F.col("has_separator"), F.expr("substring(_t, instr(_t, ':') + 1)")))
    return d.withColumnRenamed("_t", "text")


def split_keyed_lines(lines: DataFrame, ts_ms: int, line: str = "line", null_key: str | None = "null") -> DataFrame:
    """Loaded lines: one row per non-blank, non-comment line with key, value and ts_ms."""
    d = with_line_parts(lines, line, null_key).where(~F.col("skipped"))
    return d.select(
        "file_name", "line_no", "has_separator", "key", "value", F.lit(ts_ms).cast("bigint").alias("ts_ms")
    )


def read_line_files(spark: SparkSession, root: str, streaming: bool = False, **options) -> DataFrame:
    """Read dropped text files under ``root`` as (file_name, line_no, line).

    ``file_name`` is the path relative to ``root``. Each file is read whole and
    split on newlines, which numbers its lines; a final newline does not start
    a line. Drop files are small batches, read one per row.
    """
    reader = spark.readStream if streaming else spark.read
    base = root.rstrip("/")
    files = (
        reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
        .options(**options).load(base)
        .select(F.col("value").alias("_content"), F.input_file_name().alias("_path"))
    )
    rel = F.regexp_extract(F.col("_path"), r"^.*?" + _escape(base.split("://")[-1].removeprefix("file:")) + r"/(.*)$", 1)
    body = F.regexp_replace(F.col("_content"), r"\n\z", "")
    return files.select(
        rel.alias("file_name"),
        F.posexplode(F.split(body, "\n")).alias("_pos", "line"),
    ).select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def _escape(text: str) -> str:
    return re.escape(text)


LINE_RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_line_records(spark: SparkSession, root: str, streaming: bool = False, format: str = "json",
                      **options) -> DataFrame:
    """Read landed line records (file_name, line_no, line) with a declared schema.

    This is the landing form of dropped files whose lines may themselves hold
    newlines; each file of records is picked up once by a stream.
    """
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(LINE_RECORD_SCHEMA).format(format).option("recursiveFileLookup", "true")
            .options(**options).load(root))
