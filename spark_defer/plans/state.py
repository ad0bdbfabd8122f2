"""Jobs over the restored store dumps: resume, compaction, audits and the restart job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.operators import pending, stores
from spark_defer.operators.runs import run_table
from spark_defer.plans.tables import table
from spark_defer.session import work_dir
from spark_defer.sources.sinks import write_table


def restart_point(spark: SparkSession, data_dir: str, run_id: int = 1) -> tuple[int, int]:
    """(start time, delay) of a run: the instant and delay a restart resumes with."""
    row = run_table(table(spark, data_dir, "runs")).where(F.col("run_id") == run_id).select("start_ms", "delay_ms").first()
    if row is None:
        raise ValueError(f"no run {run_id}")
    return int(row[0]), int(row[1])


def resume_pending(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """Restored schedule rows rescheduled from their own timestamps under the run's delay."""
    now, delay = restart_point(spark, data_dir, run_id)
    stored = stores.stored_pending(table(spark, data_dir, "schedule_rows"), table(spark, data_dir, "stored_payloads"))
    return pending.resume(stored, now, delay)


def restart_resume_job(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """After a stop: reschedule every stored row, emit each once when due, and empty the stores.

    Writes the rescheduled state, the delayed emissions and the stores with the
    released rows removed (payloads that no schedule row names stay); returns the emissions read back.
    """
    now, delay = restart_point(spark, data_dir, run_id)
    schedule = table(spark, data_dir, "schedule_rows")
    payloads = table(spark, data_dir, "stored_payloads")
    resumed = pending.resume(stores.stored_pending(schedule, payloads), now, delay)
    out = work_dir(spark, "restart-resume")
    write_table(resumed, f"{out}/rescheduled")
    state = spark.read.parquet(f"{out}/rescheduled")
    due_by = state.agg(F.max("release_ms")).first()[0]
    released, _ = pending.release_due(state, due_by if due_by is not None else now)
    write_table(released.select("partition", "key", "value", F.col("release_ms").alias("ts_ms")), f"{out}/emissions")
    gone = released.select(F.col("key").alias("record_key"), "partition")
    write_table(schedule.join(gone, ["record_key", "partition"], "left_anti"), f"{out}/schedule_rows")
    write_table(payloads.join(gone, ["record_key", "partition"], "left_anti"), f"{out}/stored_payloads")
    return spark.read.parquet(f"{out}/emissions")


def state_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean pending table from the two store dumps; orphans and tombstones set aside."""
    schedule = table(spark, data_dir, "schedule_rows")
    payloads = table(spark, data_dir, "stored_payloads")
    out = work_dir(spark, "state-compaction")
    write_table(stores.orphans(schedule, payloads), f"{out}/set_aside")
    write_table(stores.compact(schedule, payloads), f"{out}/pending")
    return spark.read.parquet(f"{out}/pending")


def state_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule rows without a live payload, and payloads without a schedule row."""
    return stores.orphans(table(spark, data_dir, "schedule_rows"), table(spark, data_dir, "stored_payloads"))


def state_cross_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keys held by more than one partition's store."""
    return stores.cross_partition_keys(table(spark, data_dir, "schedule_rows"), table(spark, data_dir, "stored_payloads"))


def resume_delay_change(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """How a redeploy's delay moves restored releases: stored interval against the current delay."""
    now, delay = restart_point(spark, data_dir, run_id)
    s = table(spark, data_dir, "schedule_rows")
    stored_rel = F.greatest(F.col("record_ms") + F.col("interval_ms"), F.lit(now + 1))
    current_rel = F.greatest(F.col("record_ms") + F.lit(delay), F.lit(now + 1))
    return s.select(
        "record_key", "partition",
        stored_rel.cast("bigint").alias("release_stored_ms"),
        current_rel.cast("bigint").alias("release_current_ms"),
    ).withColumn("shift_ms", F.col("release_current_ms") - F.col("release_stored_ms")).withColumn(
        "changed", F.col("shift_ms") != 0
    )


STATE_ORPHANS_SQL = """
SELECT coalesce(s.record_key, p.record_key) AS record_key,
       coalesce(s.partition, p.partition) AS partition,
       CASE WHEN p.record_key IS NULL THEN 'no_payload'
            WHEN s.record_key IS NULL THEN 'no_schedule'
            ELSE 'tombstone' END AS kind
FROM schedule_rows s FULL OUTER JOIN stored_payloads p
  ON s.record_key = p.record_key AND s.partition = p.partition
WHERE p.record_key IS NULL OR s.record_key IS NULL OR p.payload IS NULL
"""

RESUME_DELAY_CHANGE_SQL = """
WITH r AS (SELECT epoch_us(started) // 1000 AS R, delay_ms AS D FROM runs WHERE run_id = 1)
SELECT record_key, partition,
       greatest(record_ms + interval_ms, R + 1) AS release_stored_ms,
       greatest(record_ms + D, R + 1) AS release_current_ms,
       greatest(record_ms + D, R + 1) - greatest(record_ms + interval_ms, R + 1) AS shift_ms,
       greatest(record_ms + D, R + 1) <> greatest(record_ms + interval_ms, R + 1) AS changed
FROM schedule_rows, r
"""

RESUME_PENDING_SQL = """
WITH r AS (SELECT epoch_us(started) // 1000 AS R, delay_ms AS D FROM runs WHERE run_id = 1)
SELECT s.record_key AS fingerprint, s.partition, p.payload AS value, s.record_ms AS ts_ms,
       R AS scheduled_ms, D AS delay_ms, greatest(s.record_ms + D, R + 1) AS release_ms
FROM schedule_rows s LEFT JOIN stored_payloads p
  ON s.record_key = p.record_key AND s.partition = p.partition, r
"""
