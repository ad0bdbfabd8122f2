"""Tables that jobs merge into or replace, over small made-up landed records."""

import json

import pytest
from pyspark.sql import functions as F

from spark_defer.operators import merge
from spark_defer.plans import jobs
from spark_defer.sources.records import TOPIC_SCHEMA

DAY = 86_400


@pytest.fixture
def landed(spark, tmp_path):
    """A folder with a topic table of (offset, arrival in seconds, payload) rows."""

    def make(name, rows):
        data = [(0, offset, f"k{offset}", value, float(arrival), float(arrival), None) for offset, arrival, value in rows]
        table = spark.createDataFrame(data, "partition int, offset long, key string, value string, ts double, arrival double, "
                                            "headers array<struct<key:string,value:string>>")
        table.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA]).write.parquet(f"{tmp_path}/{name}/topic_records.parquet")
        return f"{tmp_path}/{name}"

    return make


def test_a_rerun_of_a_backfill_takes_the_place_of_its_output_only(spark, landed):
    one = landed("one", [(1, 100, '{"a":1}'), (2, 200, "{"), (3, 300, '{"inputs":null}')])
    two = landed("two", [(9, 100, "{}")])
    jobs.batch_reemit_backfill(spark, two)
    for _ in range(2):
        assert jobs.batch_reemit_backfill(spark, one).count() == 4
        out = jobs.output_folder(spark, "backfill", one)
        assert sorted(r.offset for r in spark.read.parquet(f"{out}/emissions").collect()) == [1, 1, 3, 3]
        assert [(r.offset, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(2, "malformed_json")]
    other = spark.read.parquet(f"{jobs.output_folder(spark, 'backfill', two)}/emissions")
    assert [r.offset for r in other.collect()] == [9, 9]


def test_merged_emissions_keep_the_earliest_delivery(spark, landed):
    rows = [(1, 100, '{"a":1}'), (2, DAY + 5, '{"a":2}'), (1, DAY + 9, '{"a":1}'), (1, 100, '{"a":1}'), (3, 5 * DAY, "[]")]
    found = jobs.emission_table_merge(spark, landed("days", rows)).collect()
    assert sorted((r.offset, r.emission, r.ts_ms) for r in found) == [
        (1, "delayed", 160_000), (1, "first", 100_000), (2, "delayed", (DAY + 65) * 1000), (2, "first", (DAY + 5) * 1000)]
    assert {r.offset: json.loads(r.value)["a"] for r in found} == {1: 1, 2: 2}


def test_a_merge_writes_only_what_is_new_or_better(spark, tmp_path):
    schema, path = "k int, at int, v string", f"{tmp_path}/t"
    batches = [[(1, 5, "a"), (2, 5, "b"), (2, 6, "c")], [(2, 4, "d"), (1, 7, "e"), (3, 1, "f")], [(2, 4, "d"), (1, 5, "a")], []]
    sizes = []
    for batch in batches:
        merge.merge_into(spark, path, spark.createDataFrame(batch, schema), ["k"], ["at"])
        sizes.append(merge.log(spark, path, schema).count())
    assert sizes == [2, 4, 4, 4]
    assert sorted(map(tuple, merge.merged(spark, path, schema, ["k"], ["at"]).collect())) == [(1, 5, "a"), (2, 4, "d"), (3, 1, "f")]


def test_rows_alone_in_their_key_are_not_moved(spark, tmp_path):
    schema, path = "k int, at int, v string", f"{tmp_path}/t"
    for batch in [[(1, 5, "a"), (None, 5, "b")], [(2, 4, "c"), (None, 5, "b")]]:
        merge.merge_into(spark, path, spark.createDataFrame(batch, schema), ["k"], ["at"])
    found = merge.merged(spark, path, schema, ["k"], ["at"])
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.v for r in found.collect()) == ["a", "b", "c"]
