"""Payload jobs: decode, validate, mark, fingerprint, flatten and profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.functions.payload import json_paths, typed_members
from spark_defer.plans.tables import checked_records, records, valid_records

KEYS = ["partition", "offset"]


def source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic in the record shape, with times as epoch ms; every row kept."""
    return records(spark, data_dir)


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload decoded without a schema: its root type and canonical text."""
    return checked_records(spark, data_dir, texts=("canonical",)).select(*KEYS, "arrival_ms", "root_type", "canonical")


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the reason its payload is rejected (null when valid)."""
    return checked_records(spark, data_dir, texts=()).select(*KEYS, "arrival_ms", "reason", "valid")


def json_set_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payloads with inputs.second set to "Y", as canonical text."""
    return valid_records(spark, data_dir, texts=("marked",)).select(*KEYS, "arrival_ms", F.col("marked").alias("value"))


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payloads' canonical text and its SHA-256 content fingerprint."""
    return valid_records(spark, data_dir, texts=("canonical", "fingerprint")).select(*KEYS, "arrival_ms", "canonical", "fingerprint")


# (payload member, output column, type)
FLAT_FIELDS = [
    ("version", "version", "bigint"),
    ("correlationId", "correlation_id", "string"),
    ("clientTimeZone", "client_time_zone", "string"),
    ("inputs.id", "input_id", "bigint"),
    ("inputs.starttime", "starttime", "string"),
    ("inputs.opcode", "opcode", "string"),
    ("inputs.msisdn", "msisdn", "string"),
    ("inputs.customer_id", "customer_id", "string"),
    ("inputs.second", "second", "string"),
]


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented payload fields of valid records as typed columns, read before marking."""
    read = records(spark, data_dir).select(*KEYS, typed_members("value", FLAT_FIELDS).alias("members"))
    return read.where("members.valid").select(*KEYS, *[f"members.{name}" for _, name, _ in FLAT_FIELDS])


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid payloads hold each field path with each JSON type."""
    v = valid_records(spark, data_dir, texts=("canonical",)).select(F.explode(json_paths(F.col("canonical"))).alias("p"))
    return v.groupBy(F.col("p.path").alias("path"), F.col("p.json_type").alias("json_type")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
