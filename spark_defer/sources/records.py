"""Keyed record sources: landed topic tables, file streams and Kafka frames.

Every source yields the engine's record shape::

    partition INT, offset BIGINT, key STRING, value STRING,
    ts_ms BIGINT, arrival_ms BIGINT, headers ARRAY<STRUCT<key STRING, value STRING>>

``ts_ms`` is the record's own timestamp and ``arrival_ms`` the moment it was
consumed, both epoch milliseconds truncated down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_defer.functions.timing import epoch_ms

HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

# Landed topic table: one row per consumed Kafka record.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("headers", HEADERS_TYPE),
    ]
)

RECORD_COLUMNS = ["partition", "offset", "key", "value", "ts_ms", "arrival_ms", "headers"]


def read_topic_table(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Read a landed topic table (parquet) with its declared schema; no inference.

    A stream reads a folder; a path naming one file is streamed
    from its folder with a file-name filter.
    """
    if not streaming:
        return spark.read.schema(TOPIC_SCHEMA).options(**options).parquet(path)
    reader = spark.readStream.schema(TOPIC_SCHEMA).options(**options)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def to_records(topic: DataFrame, extra=()) -> DataFrame:
    """Landed topic rows in the record shape, every row kept (plus any ``extra`` columns)."""
    return topic.select(
        *extra,
        "partition",
        "offset",
        "key",
        "value",
        epoch_ms("ts").alias("ts_ms"),
        epoch_ms("arrival").alias("arrival_ms"),
        "headers",
    )


def read_records(spark: SparkSession, path: str | None = None, format: str = "parquet",
                 streaming: bool = False, **options) -> DataFrame:
    """Read keyed records from a landed table or a Kafka topic.

    ``format="parquet"`` reads a landed topic table at ``path``; ``"kafka"``
    subscribes with the given connector options (for example
    ``kafka.bootstrap.servers`` and ``subscribe``), stamping arrival with the
    processing time.
    """
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        return from_kafka(reader.format("kafka").options(**{"includeHeaders": "true"} | options).load())
    return to_records(read_topic_table(spark, path, streaming, **options))


def from_kafka(frame: DataFrame, arrival=None) -> DataFrame:
    """Map a Kafka source frame (binary key/value, timestamp, headers) to the record shape.

    A frame read without headers gives null headers.
    """
    arrival_col = F.current_timestamp() if arrival is None else arrival
    if "headers" not in frame.columns:
        frame = frame.withColumn("headers", F.lit(None).cast("array<struct<key: string, value: binary>>"))
    return frame.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        epoch_ms(F.col("timestamp")).alias("ts_ms"),
        epoch_ms(arrival_col).alias("arrival_ms"),
        F.transform(
            F.col("headers"),
            lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value")),
        ).cast(HEADERS_TYPE).alias("headers"),
    )
