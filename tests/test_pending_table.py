"""The stored pending table against its rule written out plainly, hour by hour."""

import random

import pytest

from spark_defer.operators import coalesce, merge, pending_table

HOUR = 3_600_000
SCHEMA = "fingerprint string, partition int, offset long, arrival_ms long, ts_ms long, release_ms long, value string"


def made_up_rows(seed, n, hours):
    draw, rows = random.Random(seed), []
    for i in range(n):
        arrival = draw.choice([draw.randrange(hours * HOUR), draw.randrange(hours) * HOUR, draw.randrange(2 * HOUR)])
        ts = arrival - draw.choice([0, 0, 100_000, 20 * HOUR, -9 * HOUR])
        release = max(ts + draw.choice([60_000, 5 * HOUR]), arrival + 1)
        rows.append((draw.choice("aaaaabcdefgh"), draw.randrange(2), i, arrival, ts, release, f"v{i}"))
    return rows + rows[:5]


def plain_table(rows, end):
    """The open cycles beyond ``end`` over all rows that arrived before it."""
    table = {}
    for fp, part, offset, arrival, ts, release, value in sorted(rows, key=lambda r: (r[0], r[3], r[1], r[2])):
        if arrival < end:
            before = table.get(fp)
            joined = before is not None and arrival < before[2]
            table[fp] = (value, ts, min(before[2], release) if joined else release, before[3] + 1 if joined else 1)
    return {fp: entry for fp, entry in table.items() if entry[2] > end}


@pytest.mark.parametrize("hours_at_once, key_moments", [(3, 200_000), (30, 0)])
def test_every_state_of_the_table_can_be_read_back(spark, tmp_path, monkeypatch, hours_at_once, key_moments):
    monkeypatch.setattr(coalesce, "KEY_MOMENTS", key_moments)
    rows, path, hours = made_up_rows(hours_at_once, 150, 12), f"{tmp_path}/table", 12
    frame = spark.createDataFrame(rows, SCHEMA)
    for end in range(hours_at_once, hours + hours_at_once, hours_at_once):
        pending_table.merge_hours(spark, path, frame, min(end, hours) * HOUR)
    stretches = pending_table.history(spark, path, hours * HOUR).collect()
    for hour in range(1, hours + 1):
        end = hour * HOUR
        found = {r.fingerprint: (r.value, r.ts_ms, r.release_ms, r.members) for r in stretches
                 if r.from_ms <= end and (r.until_ms is None or r.until_ms > end)}
        assert found == plain_table(rows, end), hour
    now = pending_table.table_at(spark, path, 7 * HOUR).collect()
    assert {r.fingerprint: (r.value, r.ts_ms, r.release_ms, r.members) for r in now} == plain_table(rows, 7 * HOUR)
    count = pending_table.log(spark, path).count()
    pending_table.merge_hours(spark, path, frame, hours * HOUR)  # once more
    assert pending_table.log(spark, path).count() == count


def test_a_table_without_rows_is_empty(spark, tmp_path):
    pending_table.merge_hours(spark, f"{tmp_path}/t", spark.createDataFrame([], SCHEMA), HOUR)
    assert pending_table.table_at(spark, f"{tmp_path}/t", HOUR).count() == 0 == pending_table.log(spark, f"{tmp_path}/none").count()


def test_an_entry_outlasts_one_released_in_the_same_hour(spark, tmp_path):
    opened = ("a", HOUR, "new", 0, 3 * HOUR, 1, 3 * HOUR)
    released = ("a", HOUR, "old", 0, HOUR - 5, 2, 5 * HOUR)
    merge.commit(spark.createDataFrame([opened, released], pending_table.LOG).coalesce(1), spark, f"{tmp_path}/t")
    assert [(r.value, r.until_ms) for r in pending_table.history(spark, f"{tmp_path}/t", 9 * HOUR).collect()] == [("new", 3 * HOUR)]
