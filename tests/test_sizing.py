"""Audits of delayed emissions against plain computations over the decoded records."""

from collections import Counter, defaultdict

import pytest

from spark_defer.operators.running import running
from spark_defer.plans import jobs, pending, sizing
from spark_defer.plans.tables import valid_records

MINUTE, DAY = 60_000, 86_400_000


@pytest.fixture(scope="module")
def valid(spark, sf0001):
    return valid_records(spark, sf0001, extra=["arrival"]).collect()


def release(r, delay):
    return max(r.ts_ms + delay, r.arrival_ms + 1)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_running_values_cross_slices(spark):
    data = [("a", at, at % 3) for at in range(0, 100, 7)] + [("b", 50, 1)]
    got = running(spark.createDataFrame(data, "k string, at long, v long"), ["k"], "at", ["at"], ["v"], ["at"], slice_ms=10).collect()
    assert {(r.k, r["at"]): (r.running_v, r.running_at) for r in got} == {
        (k, at): (sum(v for key, x, v in data if key == k and x <= at), at) for k, at, _ in data}


def test_lag_percentiles(spark, sf0001, valid):
    lags = defaultdict(list)
    for r in valid:
        lags[r.partition].append(release(r, MINUTE) - r.arrival_ms)
    want = Counter()
    for partition, own in lags.items():
        own.sort()
        want[(partition, len(own), own[0], *[own[-(-q * len(own) // 100) - 1] for q in (5, 50, 95, 99)], own[-1])] += 1
    assert rows(sizing.emission_lag_by_partition(spark, sf0001)) == want


def test_store_peaks(spark, sf0001, valid):
    want = Counter()
    for delay in sizing.DELAYS_MS:
        for partition in {r.partition for r in valid}:
            own = [(r.arrival_ms, release(r, delay), len(r.value.encode())) for r in valid if r.partition == partition]
            held = [(at, [size for a, b, size in own if a <= at < b]) for at in sorted({a for a, _, _ in own})]
            most = max(len(sizes) for _, sizes in held)
            want[(delay, partition, most, next(at for at, x in held if len(x) == most), max(sum(x) for _, x in held))] += 1
    assert rows(sizing.delay_sizing(spark, sf0001)) == want


def test_missed_timers(spark, sf0001, valid):
    events = []
    for r in {(r.partition, r.offset, r.arrival): r for r in valid}.values():
        events += [(r.arrival_ms, 0, r.arrival, r.offset, r), (release(r, MINUTE), 1, r.arrival, r.offset, r)]
    filled, emptied, want = {}, {}, Counter()
    for at, timer, _, _, r in sorted(events, key=lambda e: e[:4]):
        entry = r.partition, r.fingerprint
        if timer and not filled[entry]:
            want[(r.partition, r.offset, r.arrival_ms, r.fingerprint, at, emptied[entry])] += 1
        elif timer:
            emptied[entry] = at
        filled[entry] = not timer
    assert want and rows(sizing.missed_timer_audit(spark, sf0001)) == want


def test_restored_keys(spark, sf0001, valid):
    firsts, want = defaultdict(lambda: defaultdict(set)), Counter()
    for r in valid:
        firsts[r.marked][r.ts_ms].add(r.key)
    for r in valid:
        at = release(r, MINUTE)
        origin = max(ts for ts in firsts[r.marked] if ts <= at - MINUTE)
        keys = firsts[r.marked][origin]
        want[(r.fingerprint, at, None if None in keys else min(keys), origin, len(keys))] += 1
    assert rows(sizing.delayed_key_restore(spark, sf0001)) == want


def test_backlog_and_snapshot(spark, sf0001, valid):
    def held(at):
        return [r for r in valid if r.arrival_ms <= at < release(r, DAY)]

    want = {at: (len(held(at)), len({r.fingerprint for r in held(at)})) for at in range(pending.SPAN_START, pending.SPAN_END + 1, 3_600_000)}
    got = pending.pending_backlog_hourly(spark, sf0001).collect()
    assert {r.hour_ms: (r.n_pending, r.n_fingerprints) for r in got} == want and len(got) == len(want)
    snapshot = pending.pending_snapshot(spark, sf0001).select("partition", "offset", "fingerprint")
    assert rows(snapshot) == Counter((r.partition, r.offset, r.fingerprint) for r in held(pending.SNAPSHOT_AT))


def test_backfill_replaces_its_output(spark, sf0001, valid):
    assert jobs.batch_reemit_backfill(spark, sf0001).count() == 2 * len(valid)
    jobs.batch_reemit_backfill(spark, sf0001)
    table = f"{jobs.output_folder(spark, 'backfill', sf0001)}/emissions"
    assert spark.read.parquet(table).count() == 2 * len(valid)
