"""Sinks for emissions: checkpointed folder sinks, batch tables and Kafka frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_defer.sources.records import HEADERS_TYPE

#: Of parquet tables. Payloads take about half the space that they take with Spark's default.
COMPRESSION = "zstd"

EMISSION_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("emission", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("headers", HEADERS_TYPE),
    ]
)


def keyed_records(emissions: DataFrame) -> DataFrame:
    """The sink's record shape: emission, key, value text, ts_ms and headers."""
    return emissions.select("emission", "key", "value", "ts_ms", "headers")


def write_stream(stream: DataFrame, path: str, checkpoint: str, format: str = "json",
                 trigger_available_now: bool = True, query_name: str | None = None, **options):
    """Start an append-mode, exactly-once file sink with its checkpoint; returns the query.

    The file sink commits each micro-batch in its metadata log, so a restart on
    the same checkpoint never writes a batch twice.
    """
    writer = stream.writeStream.format(format).option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append").options(**options)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_table(df: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite",
                partitionBy=None, **options) -> None:
    """Write a batch table; the default mode replaces it, so a rerun never appends."""
    if format == "parquet":
        options = {"compression": COMPRESSION} | options
    w = df.write.mode(mode).format(format).options(**options)
    if partitionBy:
        w = w.partitionBy(partitionBy)
    w.save(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType, format: str = "json") -> DataFrame:
    """Read a folder written by a sink back with a declared schema."""
    return spark.read.schema(schema).format(format).load(path)


def to_kafka(emissions: DataFrame, topic: str | None = None) -> DataFrame:
    """Producer frame for Spark's Kafka sink: key and value bytes plus headers.

    The Kafka sink cannot set the record timestamp, so ``ts_ms`` and the
    emission kind travel as headers next to the record's own headers.
    """
    extra = F.array(
        F.struct(F.lit("emission").alias("key"), F.col("emission").alias("value")),
        F.struct(F.lit("ts_ms").alias("key"), F.col("ts_ms").cast("string").alias("value")),
    )
    headers = F.concat(F.coalesce(F.col("headers"), F.array().cast(HEADERS_TYPE)), extra)
    cols = [
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.transform(headers, lambda h: F.struct(h["key"].alias("key"), h["value"].cast("binary").alias("value"))).alias("headers"),
    ]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return emissions.select(*cols)


def write_kafka(emissions: DataFrame, checkpoint: str, topic: str, **options):
    """Stream emissions to a Kafka topic with full acknowledgement (``acks=all``)."""
    frame = to_kafka(emissions, topic)
    return (
        frame.writeStream.format("kafka").option("checkpointLocation", checkpoint)
        .option("kafka.acks", "all").options(**options).start()
    )
