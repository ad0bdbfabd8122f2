from pyspark.sql import functions as F

from spark_defer.functions import timing as t
from spark_defer.functions.payload import with_payload
from spark_defer.operators import emit

# worked cases: ts_ms = 1000000, delay 60000
CASES = [
    (1000000, 0, 60000, 1060000, 0, 60),
    (1020500, 20500, 39500, 1060000, 20, 39),
    (1059999, 59999, 1, 1060000, 59, 0),
    (1060000, 60000, 1, 1060001, 59, 0),
    (1300000, 300000, 1, 1300001, 59, 0),
    (998500, -1500, 61500, 1060000, -1, 61),
]


def test_timing_cases(spark):
    df = spark.createDataFrame([(1000000, c[0]) for c in CASES], "ts_ms long, arrival_ms long")
    got = df.select(
        "arrival_ms", t.age_ms().alias("age"), t.wait_ms().alias("w"), t.release_ms().alias("r"),
        t.used_s(t.wait_ms()).alias("u"), t.wait_s(t.wait_ms()).alias("s"),
    ).orderBy("arrival_ms").collect()
    want = sorted(CASES)
    assert [tuple(r) for r in got] == [tuple(c) for c in want]


def test_utc_day_of_negative_ms(spark):
    r = spark.range(1).select(t.utc_date(F.lit(-1)).cast("string").alias("d")).first()
    assert r.d == "1969-12-31"


def _rows(spark):
    # made-up payloads for the test: duplicates, odd shapes, null and empty keys
    data = [
        (0, 1, "k", '{"b":1,"inputs":{"second":"N"}}', 1000, 1000),
        (0, 1, "k", '{"b":1,"inputs":{"second":"N"}}', 1000, 1000),
        (0, 2, None, '{"inputs": {"second": "N"},  "b": 1}', 5000, 2000),
        (1, 3, "", "{}", -1, 70000),
        (1, 4, " k ", '{"inputs":5}', 1000, 1000),
        (1, 5, "k", None, 1000, 1000),
    ]
    return spark.createDataFrame(
        data, "partition int, offset long, key string, value string, ts_ms long, arrival_ms long"
    ).withColumn("headers", F.lit(None).cast("array<struct<key:string,value:string>>"))


def test_emit_twice_laws(spark):
    v = with_payload(_rows(spark)).where("valid")
    out = emit.emit_twice(v, 60000).collect()
    assert len(out) == 2 * 4
    first = {(r.partition, r.offset): r for r in out if r.emission == "first"}
    for r in out:
        if r.emission == "delayed":
            f = [x for x in out if x.emission == "first" and (x.partition, x.offset) == (r.partition, r.offset)][0]
            assert r.ts_ms >= f.ts_ms + 60000
            assert r.value == f.value
    delayed_keys = {r.key for r in out if r.emission == "delayed" and r.offset in (1, 2)}
    assert len(delayed_keys) == 1
    assert first[(1, 3)].key == "" and first[(0, 2)].key is None


def test_emit_twice_plan_has_no_shuffle(spark):
    v = with_payload(_rows(spark)).where("valid")
    plan = emit.emit_twice(v, 60000)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
