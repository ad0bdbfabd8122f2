"""Spark queries against reference SQL run by DuckDB over the same tables."""

import duckdb
import pandas as pd
import pytest

from spark_defer.plans import state, timing

TABLES = ["topic_records", "schedule_rows", "stored_payloads", "runs", "keyed_lines"]

PAIRS = [
    (timing.record_age, timing.RECORD_AGE_SQL),
    (timing.release_schedule, timing.RELEASE_SCHEDULE_SQL),
    (timing.schedule_audit, timing.SCHEDULE_AUDIT_SQL),
    (state.state_orphans, state.STATE_ORPHANS_SQL),
    (state.resume_delay_change, state.RESUME_DELAY_CHANGE_SQL),
    (state.resume_pending, state.RESUME_PENDING_SQL),
]


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def norm(pdf: pd.DataFrame) -> list:
    cols = sorted(pdf.columns)
    return sorted(tuple(None if pd.isna(v) else v for v in row) for row in pdf[cols].astype(object).itertuples(index=False))


@pytest.mark.parametrize("query,sql", PAIRS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_query_matches_sql(spark, sf001, query, sql):
    got = query(spark, sf001).toPandas()
    want = duck(sf001, sql)
    assert sorted(got.columns) == sorted(want.columns)
    assert norm(got) == norm(want)
