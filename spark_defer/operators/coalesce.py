"""Collapsing equal payloads while pending: delay cycles per fingerprint.

Rows of one fingerprint are taken in arrival order. The first opens a cycle with its own release time. A next row joins
the open cycle when it arrives before the cycle's release, and the cycle's release becomes the lesser of the two (the
earliest pending copy empties the shared entry); otherwise it opens a new cycle. Each cycle is emitted once, with its last
member's payload.

The rule is sequential within a fingerprint, yet no fingerprint has to fit one task. Rows of one fingerprint and
millisecond are always in one cycle, so they are first added up to one *moment*. Fingerprints of up to ``KEY_MOMENTS``
moments are folded in one pass. The others take three:

1. The moments are cut into hours. Each hour tells, for every release that a cycle open before it may have, which release
   is open after it. That is a short step function, as most ways through an hour soon meet.
2. One pass over these steps gives the release that is open when each hour begins.
3. All hours are then finished in parallel.

Both ways give the part of each cycle that lies in each hour, and these parts are joined. A task holds one hour of one
large fingerprint at most: 3.6 million moments, however many rows there are. Payloads take no part in the steps; each
cycle fetches its own from the rows in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_defer.session import work_dir
from spark_defer.sources.sinks import write_table

HOUR_MS = 3_600_000
NEVER, ALWAYS = -(2**62), 2**62
#: Moments of one fingerprint that a task folds at once.
KEY_MOMENTS = 200_000


def _whole(batches: Iterator[pd.DataFrame], *group: str) -> Iterator[pd.DataFrame]:
    """Cut sorted rows anew, so that no piece ends within rows that are equal in the ``group`` columns."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[list(group)].iloc[-1]
        cut = int((batch[list(group)] != last).any(axis=1).sum())
        if cut:
            yield pd.concat([*kept, batch.iloc[:cut]], ignore_index=True)
            kept = []
        elif kept and (kept[-1][list(group)].iloc[-1] != last).any():
            yield pd.concat(kept, ignore_index=True)
            kept = []
        kept.append(batch.iloc[cut:])
    if kept:
        yield pd.concat(kept, ignore_index=True)


class _Hours:
    """Moments of whole hours, and for each the moment that would open the next cycle if it opened one itself."""

    def __init__(self, rows: pd.DataFrame):
        keys, hours = rows["key"].to_numpy(), rows["hour"].to_numpy()
        self.arrival, self.release = rows["arrival"].to_numpy(), rows["release"].to_numpy()
        n = self.n = len(rows)
        self.first = np.append(True, (keys[1:] != keys[:-1]) | (hours[1:] != hours[:-1]))
        self.starts = np.flatnonzero(self.first)
        self.group = np.cumsum(self.first) - 1
        self.ends = np.append(self.starts[1:], n)
        self.begin = hours[self.starts] * HOUR_MS
        self.at = self.arrival - self.begin[self.group] + self.group * (HOUR_MS + 1)
        # a cycle ends at the first moment that is not before the release of any member up to then
        after = self.reached(self.release, self.group)
        self.after = np.minimum(np.minimum.accumulate(after[::-1])[::-1], self.ends[self.group])
        self.next = np.where(self.after < self.ends[self.group], self.after, n)

    def reached(self, release: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The first moment of the hour at or after a release; the hour's end if there is none."""
        within = np.clip(release - self.begin[group], 0, HOUR_MS)
        return np.searchsorted(self.at, within + group * (HOUR_MS + 1))

    def least_release(self) -> np.ndarray:
        """For each moment the least release from it to the end of its hour."""
        order = np.argsort(self.release, kind="stable")
        rank = np.empty(self.n, np.int64)
        rank[order] = np.arange(self.n)
        shift = self.group * self.n
        return self.release[order[np.minimum.accumulate((rank + shift)[::-1])[::-1] - shift]]


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each hour: with an open release up to ``upto``, which ``release`` is open after it and how many cycles it opens."""
    for rows in _whole(batches, "key", "hour"):
        hours = _Hours(rows)
        last, jump = np.arange(hours.n + 1), np.append(hours.next, hours.n)
        opened = np.append(rows["opened"].to_numpy(), 0)
        while (jump < hours.n).any():  # follow the cycles from every moment at once, in strides that double
            opened = opened + opened[jump]
            last = np.where(jump < hours.n, last[jump], last)
            jump = jump[jump]
        least, reach = hours.least_release(), hours.after[hours.starts]
        entry = np.flatnonzero(np.arange(hours.n) <= reach[hours.group])
        group = hours.group[entry]
        changes = (np.diff(last[entry]) != 0) | (np.diff(opened[entry]) != 0) | (np.diff(group) != 0)
        entry = entry[np.append(changes, True)]
        upto = np.where(entry == reach[hours.group[entry]], ALWAYS, hours.arrival[entry])
        joined = hours.starts[reach == hours.ends]  # an open cycle may also take in the whole hour
        source = np.concatenate([entry, joined])
        yield pd.DataFrame({
            "key": rows["key"].to_numpy()[source], "hour": rows["hour"].to_numpy()[source],
            "upto": np.concatenate([upto, np.full(len(joined), ALWAYS)]),
            "release": np.concatenate([least[last[entry]], least[joined]]),
            "opened": np.concatenate([opened[entry], np.zeros(len(joined), np.int64)]),
        })


def _open_releases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The open release and the number of cycles before each hour, as a row ahead of its moments."""
    key = hour = None
    release, number = NEVER, 0
    for batch in batches:
        found = []
        for k, h, upto, left, opened in zip(*[batch[c].tolist() for c in ("key", "hour", "upto", "release", "opened")]):
            if k != key:
                key, hour, release, number = k, None, NEVER, 0
            if h == hour or upto < release:
                continue
            found.append((k, h, h * HOUR_MS - 1, release, 0, number))
            hour, release, number = h, left if opened else min(release, left), number + opened
        yield pd.DataFrame(found, columns=["key", "hour", "arrival", "release", "members", "opened"])


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The part of each cycle that lies in each hour."""
    for rows in _whole(batches, "key", "hour"):
        ahead = rows["members"] == 0
        before, rows = rows[ahead], rows[~ahead]
        hours = _Hours(rows)
        here = np.minimum(hours.reached(before["release"].to_numpy(), np.arange(len(before))), hours.after[hours.starts])
        here, opens = here[here < hours.ends], np.zeros(hours.n, bool)
        while len(here):
            opens[here] = True
            here = hours.next[here]
            here = here[here < hours.n]
        added = rows["opened"].to_numpy() * opens
        upto = np.cumsum(added)
        number = upto + (before["opened"].to_numpy() - (upto - added)[hours.starts])[hours.group]
        cuts = np.flatnonzero(hours.first | opens)
        yield pd.DataFrame({
            "key": rows["key"].to_numpy()[cuts], "hour": rows["hour"].to_numpy()[cuts], "cycle_no": number[cuts],
            "members": np.add.reduceat(rows["members"].to_numpy(), cuts),
            "first_arrival": hours.arrival[cuts], "last_arrival": hours.arrival[np.append(cuts[1:], hours.n) - 1],
            "release": np.minimum.reduceat(hours.release, cuts),
        })


def _folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The part of each cycle that lies in each hour, from all moments of each key."""
    for rows in _whole(batches, "key"):
        n, keys, hours = len(rows), rows["key"].to_numpy(), rows["hour"].to_numpy()
        arrival, release = rows["arrival"].to_numpy(), rows["release"].to_numpy()
        first = np.append(True, keys[1:] != keys[:-1])
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], n)
        opens = first.copy()
        several = ends - starts > 1
        for a, b in zip(starts[several].tolist(), ends[several].tolist()):
            # a cycle ends at the first moment that is not before the release of any member up to then
            after = np.minimum.accumulate(np.searchsorted(arrival[a:b], release[a:b])[::-1])[::-1].tolist()
            here = 0
            while here < b - a:
                opens[a + here] = True
                here = after[here]
        upto = np.cumsum(rows["opened"].to_numpy() * opens)
        ahead = np.append(0, upto)[starts]
        cuts = np.flatnonzero(opens | np.append(True, hours[1:] != hours[:-1]))
        yield pd.DataFrame({
            "key": keys[cuts], "hour": hours[cuts], "cycle_no": (upto - ahead[np.cumsum(first) - 1])[cuts],
            "members": np.add.reduceat(rows["members"].to_numpy(), cuts), "first_arrival": arrival[cuts],
            "last_arrival": arrival[np.append(cuts[1:], n) - 1], "release": np.minimum.reduceat(release, cuts),
        })


def _longs(*names: str) -> list[T.StructField]:
    return [T.StructField(name, T.LongType()) for name in names]


def hourly_parts(moments: DataFrame) -> DataFrame:
    """The part of each cycle that lies in each hour: key, hour, cycle_no, members, first_arrival, last_arrival, release.

    ``moments`` is a written table of key, arrival, release, members and opened.
    """
    name = moments.schema["key"]
    result = T.StructType([name, *_longs("hour", "cycle_no", "members", "first_arrival", "last_arrival", "release")])
    hour = F.floor(F.col("arrival") / F.lit(HOUR_MS)).alias("hour")
    placed = moments.select("key", hour, "arrival", "release", "members", "opened")
    # counted by hash, which is shorter than most keys; a key that shares the hash of a large one may be folded either way
    large = placed.groupBy(F.xxhash64("key").alias("hash")).count().where(F.col("count") > KEY_MOMENTS).select("hash")
    path = f"{work_dir(moments.sparkSession, 'large-keys')}/table"
    write_table(large, path)
    large = moments.sparkSession.read.schema(large.schema).parquet(path)
    any_large = not large.isEmpty()
    small = placed.join(large, F.xxhash64("key") == F.col("hash"), "left_anti") if any_large else placed
    parts = small.repartition("key").sortWithinPartitions("key", "arrival").mapInPandas(_folded, result)
    if not any_large:
        return parts
    placed = placed.join(large, F.xxhash64("key") == F.col("hash"), "left_semi")
    steps = placed.repartition("key", "hour").sortWithinPartitions("key", "hour", "arrival").mapInPandas(
        _steps, T.StructType([name, *_longs("hour", "upto", "release", "opened")]))
    before = steps.repartition("key").sortWithinPartitions("key", "hour", "upto").mapInPandas(
        _open_releases, T.StructType([name, *_longs("hour", "arrival", "release", "members", "opened")]))
    return parts.unionByName(placed.unionByName(before).repartition("key", "hour")
                             .sortWithinPartitions("key", "hour", "arrival").mapInPandas(_parts, result))


def with_member(found: DataFrame, members: DataFrame, pick: Callable[[str], Column]) -> DataFrame:
    """Each row of ``found`` with the greatest or least member of its key and moment.

    ``members`` holds key, moment and member, the first two named as in ``found``. They are moved between tasks once.
    """
    key, moment, member = members.columns
    return found.join(members, [key, moment]).groupBy(*found.columns).agg(pick(member).alias(member))


def cycles(rows: DataFrame, key: str = "fingerprint", arrival: str = "arrival_ms",
           release: str = "release_ms", order: Sequence[str] = ("partition", "offset"),
           carry: Sequence[str] = ("partition", "offset", "value"),
           first_carry: Sequence[str] = ()) -> DataFrame:
    """One row per delay cycle of each key.

    Output: ``key, cycle_no, members, first_arrival_ms, release_ms``, the ``carry`` columns of the cycle's last member, and
    the ``first_carry`` columns of its first member (prefixed ``first_``). ``order`` ranks rows that arrive in the same
    millisecond.

    Every release is later than its row's arrival. Rows without a key, an arrival or a release belong to no cycle. ``rows``
    is read again for columns that are carried, so it should be a written table.
    """
    rows = rows.dropna(subset=[key, arrival, release])
    moments = rows.groupBy(F.col(key).alias("key"), F.col(arrival).alias("arrival")).agg(
        F.min(release).alias("release"), F.count(F.lit(1)).alias("members"), F.lit(1).cast("long").alias("opened"))
    spark, path = rows.sparkSession, f"{work_dir(rows.sparkSession, 'moments')}/table"
    write_table(moments, path)
    moments = spark.read.schema(moments.schema).parquet(path)

    found = hourly_parts(moments).groupBy("key", "cycle_no").agg(
        F.sum("members").alias("members"), F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"), F.min("release").alias("release"))
    if carry:
        found = with_member(found, rows.select(F.col(key).alias("key"), F.col(arrival).alias("last_arrival"),
                                               F.struct(*dict.fromkeys([*order, *carry])).alias("last")), F.max)
    if first_carry:
        found = with_member(found, rows.select(F.col(key).alias("key"), F.col(arrival).alias("first_arrival"),
                                               F.struct(*dict.fromkeys([*order, *first_carry])).alias("first")), F.min)
    return found.select(
        F.col("key").alias(key), "cycle_no", "members", F.col("first_arrival").alias("first_arrival_ms"),
        F.col("release").alias("release_ms"), *[F.col("last").getField(c).alias(c) for c in carry],
        *[F.col("first").getField(c).alias(f"first_{c}") for c in first_carry])
