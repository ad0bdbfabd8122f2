import random

import pytest
from pyspark.sql import functions as F

from spark_defer.operators import coalesce
from spark_defer.operators.heavy import heavy_hitters

SCHEMA = "fingerprint string, partition int, offset long, arrival_ms long, ts_ms long, release_ms long, value string"


@pytest.fixture(params=["in one pass", "by hours"])
def way(request, monkeypatch):
    """Fold all fingerprints whole, or cut all of them into hours."""
    if request.param == "by hours":
        monkeypatch.setattr(coalesce, "KEY_MOMENTS", 0)


def brute_cycles(rows):
    """Sequential fold of the cycle rule, written out plainly."""
    out = []
    for fp in sorted({r[0] for r in rows}):
        mine = sorted([r for r in rows if r[0] == fp], key=lambda r: (r[3], r[1], r[2]))
        cyc = None
        for r in mine:
            if cyc is not None and r[3] < cyc["release"]:
                cyc["members"] += 1
                cyc["release"] = min(cyc["release"], r[5])
                cyc["last"] = r
            else:
                if cyc is not None:
                    out.append(cyc)
                cyc = {"fp": fp, "no": (cyc["no"] + 1) if cyc else 1, "members": 1, "first": r[3], "release": r[5], "last": r}
        out.append(cyc)
    return sorted((c["fp"], c["no"], c["members"], c["first"], c["release"], c["last"][2]) for c in out)


def rows_of(arrivals, delay=60, ts=None):
    rows = []
    for i, a in enumerate(arrivals):
        t = a if ts is None or ts[i] is None else ts[i]
        rows.append(("p", 0, i, a, t, max(t + delay, a + 1), f"v{i}"))
    return rows


def spark_cycles(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    got = coalesce.cycles(df, **kw).collect()
    return sorted((r.fingerprint, r.cycle_no, r.members, r.first_arrival_ms, r.release_ms, r.offset) for r in got)


def test_duplicate_cases(spark):
    # one payload, 60 s delay, times in seconds
    cases = {
        (0, 70): [60, 130],
        (0, 30): [60],
        (0, 50, 100): [60, 160],
        (0, 0): [60],
    }
    for arrivals, releases in cases.items():
        got = spark_cycles(spark, rows_of(list(arrivals)))
        assert [g[4] for g in got] == releases, arrivals
    # a copy stamped in the past releases the shared entry early
    got = spark_cycles(spark, [("p", 0, 0, 10000, 10000, 70000, "a"), ("p", 0, 1, 20000, -100000, 20001, "b")])
    assert [g[4] for g in got] == [20001]


def test_matches_brute_force_on_random_rows(spark, way):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        fp = rnd.choice(["hot"] * 6 + ["a", "b", "c"])
        a = rnd.randrange(0, 5000)
        ts = a + rnd.choice([-3000, -50, 0, 0, 20, 900])
        rows.append((fp, rnd.randrange(3), i, a, ts, max(ts + 200, a + 1), f"v{i}"))
    rows += rows[:20]  # exact copies
    assert spark_cycles(spark, rows) == brute_cycles(rows)


def test_cycles_across_many_hours(spark, way):
    """One key over two days, with waits from a millisecond to many hours, quiet hours and crowded ones."""
    rnd, hour = random.Random(11), 3_600_000
    rows = []
    for i in range(3000):
        fp = rnd.choice(["hot"] * 8 + ["a", "b"])
        a = rnd.choice([rnd.randrange(0, 48 * hour), rnd.randrange(5 * hour - 50, 5 * hour + 50), rnd.randrange(9) * hour])
        wait = rnd.choice([1, 40, 60_000, hour, hour, 3 * hour]) if fp != "a" else 30 * hour
        rows.append((fp, rnd.randrange(3), i, a, a, a + wait, f"v{i}"))
    assert spark_cycles(spark, rows) == brute_cycles(rows)
    steady = [("p", 0, i, i * 600_000, 0, i * 600_000 + 5 * hour + i % 7, f"v{i}") for i in range(200)]
    assert spark_cycles(spark, steady) == brute_cycles(steady)
    assert spark_cycles(spark, []) == []


def test_heavy_hitters_bounds(spark):
    keys = ["hot"] * 3000 + ["warm"] * 150 + [f"k{i}" for i in range(6000)] + [None] * 500
    random.Random(1).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(5)
    got = {r.key: r.est_rows for r in heavy_hitters(df, "key").collect()}
    n = len([k for k in keys if k is not None])
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 3000) <= 0.005 * n and abs(got["warm"] - 150) <= 0.005 * n
    assert all(k in ("hot", "warm") for k in got)


def test_payloads_stay_out_of_the_written_moments(spark, monkeypatch):
    written, write = [], coalesce.write_table
    monkeypatch.setattr(coalesce, "write_table", lambda df, path: (written.append(df.schema.simpleString()), write(df, path)))
    rows = [("a", 0, 1, 5, 100, "v1"), ("a", 0, 2, 5, 90, "v2"), ("a", 0, 3, 95, 200, "v3")]
    frame = spark.createDataFrame(rows, "fingerprint string, partition int, offset long, arrival_ms long, release_ms long, value string")
    assert sorted((r.cycle_no, r.members, r.value) for r in coalesce.cycles(frame).collect()) == [(1, 2, "v2"), (2, 1, "v3")]
    assert written and not any("value" in schema for schema in written)
