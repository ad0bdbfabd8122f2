"""Outdated delayed emissions against a plain search through each key's records."""

import random
from collections import defaultdict

import pytest

from spark_defer.functions.payload import with_payload
from spark_defer.functions.timing import release_ms
from spark_defer.operators import stale
from spark_defer.plans import jobs, sizing


def plainly(records):
    """The same rows by comparing every record with all others of its key."""
    found, keys = set(), defaultdict(list)
    for record in records:
        keys[record[0], record[2]].append(record)
    for p, o, k, _, r, c in records:
        own = keys[p, k] if k is not None else []
        later = [x for x in own if x[1] > o and x[3] < r]
        newest = max(later, key=lambda x: x[1], default=None)
        if newest and newest[5] != c:
            again = [e for x in own if x[1] >= newest[1] for e in (x[3], x[4]) if e >= r]
            found.add((p, o, k, r, len(later), newest[1], min(again, default=None)))
    return found


def found(spark, records):
    columns = "partition int, offset long, key string, arrival_ms long, release_ms long, content string"
    rows = list(map(tuple, stale.stale_emissions(spark.createDataFrame(records, columns)).collect()))
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("in_order", [True, False])
def test_made_up_keys(spark, monkeypatch, in_order):
    monkeypatch.setattr(stale, "SLICE_OFFSETS", 7)
    chance, records, clock = random.Random(5), [], 0
    for offset in range(160):
        clock += chance.choice([0, 1, 3_000_000])
        arrival = clock if in_order else chance.randrange(40_000_000)
        wait = chance.choice([1, 2, 5_000_000, 10**12])
        records.append((offset % 2, offset, chance.choice(["a", "a", "", None]), arrival, arrival + wait, chance.choice("xyz")))
    want = plainly(records)
    assert want and found(spark, records) == want


def test_no_records(spark):
    assert found(spark, []) == set()


def test_landed_topic(spark, sf001):
    valid = with_payload(jobs.once_per_offset(spark, sf001), texts=("marked",)).where("valid")
    records = valid.select("partition", "offset", "key", "arrival_ms", release_ms(), "marked").collect()
    rows = [tuple(r) for r in sizing.stale_reemissions(spark, sf001).collect()]
    assert rows and len(rows) == len(set(rows)) and set(rows) == plainly([tuple(r) for r in records])
