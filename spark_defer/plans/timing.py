"""Per-record timing jobs: age, release schedule and schedule audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.functions import timing as t
from spark_defer.plans.tables import records

KEYS = ["partition", "offset"]


def record_age(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Each record's age at arrival and whether it is overdue for the delay."""
    r = records(spark, data_dir)
    return r.select(*KEYS, "ts_ms", "arrival_ms", t.age_ms().alias("age_ms"),
                    t.overdue(delay_ms=delay_ms).alias("overdue"))


def release_schedule(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Each record's remaining wait and release time."""
    r = records(spark, data_dir)
    return r.select(*KEYS, "ts_ms", "arrival_ms", t.wait_ms(delay_ms=delay_ms).alias("wait_ms"),
                    t.release_ms(delay_ms=delay_ms).alias("release_ms"))


def schedule_audit(spark: SparkSession, data_dir: str, delay_ms: int = t.DEFAULT_DELAY_MS) -> DataFrame:
    """Whole seconds of the delay used at arrival and still to wait, per record."""
    r = records(spark, data_dir).withColumn("_wait", t.wait_ms(delay_ms=delay_ms))
    return r.select(*KEYS, "arrival_ms", t.used_s("_wait", delay_ms).alias("used_s"),
                    t.wait_s("_wait").alias("wait_s"))


RECORD_AGE_SQL = """
SELECT partition, "offset",
       (epoch_us(ts) // 1000) AS ts_ms,
       (epoch_us(arrival) // 1000) AS arrival_ms,
       (epoch_us(arrival) // 1000) - (epoch_us(ts) // 1000) AS age_ms,
       (epoch_us(arrival) // 1000) - (epoch_us(ts) // 1000) > 60000 AS overdue
FROM topic_records
"""

RELEASE_SCHEDULE_SQL = """
SELECT partition, "offset", ts_ms, arrival_ms,
       greatest(60000 - (arrival_ms - ts_ms), 1) AS wait_ms,
       greatest(ts_ms + 60000, arrival_ms + 1) AS release_ms
FROM (SELECT partition, "offset", epoch_us(ts) // 1000 AS ts_ms,
             epoch_us(arrival) // 1000 AS arrival_ms FROM topic_records)
"""

SCHEDULE_AUDIT_SQL = """
SELECT partition, "offset", arrival_ms,
       CAST(trunc((60000 - w) / 1000) AS BIGINT) AS used_s,
       CAST(trunc(w / 1000) AS BIGINT) AS wait_s
FROM (SELECT partition, "offset", epoch_us(arrival) // 1000 AS arrival_ms,
             greatest(60000 - ((epoch_us(arrival) // 1000) - (epoch_us(ts) // 1000)), 1) AS w
      FROM topic_records)
"""
