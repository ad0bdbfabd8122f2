"""Removal of lines that several documents share, with an index that takes documents in and lets them go again.

A line's key is the line without ASCII white space at its ends and with A-Z lower-cased. Keys of at least ten characters
that two or more documents hold lose all their lines, except in the document with the smallest doc_id that holds them.

The index has three tables:

* ``references`` (key, doc_id), the exact record of which document holds which key;
* ``counts`` (key, documents, first_doc, last_doc), the exact reference counts;
* ``filters`` (shard, slots), cuckoo filters of the shared keys, one for each shard of the key space.

A filter can forget a key, so deleting documents makes the lines that only they shared come back. While a batch is read,
the filters rule out almost all lines that nobody shares; only the rest is joined with the exact counts. They are sent to
the tasks only up to ``FILTER_BYTES``; a larger index joins all lines, with equal results.

Null and empty texts have one empty line. Rows with one doc_id are one document. Rows with a null doc_id hold no keys and
stay as they are. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import documents, saved, slices

MIN_CHARS = 10
WHITE = " \t\n\r\x0b\x0c"
#: Most bytes of filters that are broadcast.
FILTER_BYTES = 64 << 20
#: Shared keys that one shard is planned for; a filter that fills up doubles.
SHARD_KEYS = 500_000

REFERENCES = "key binary, doc_id long"
FILTERS = "shard int, slots binary"


class CuckooFilter:
    """A set of 128-bit keys with deletion: four 16-bit fingerprints in each of 2**n buckets; 0 is a free slot."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, 4)

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros(4 << max(4, int(keys / 3).bit_length()), np.uint16))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key, given as rows of two 64-bit halves."""
        mask = np.uint64(len(self.slots) - 1)
        mark = keys[:, 1] >> np.uint64(48) | np.uint64(1)
        first = keys[:, 0] & mask
        return mark, first, first ^ (mark * np.uint64(0x5BD1E995) & mask)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self.places(keys)
        return ((self.slots[first] == mark[:, None]) | (self.slots[second] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """False if the filter is full; it must then be built anew in a larger size."""
        mask = len(self.slots) - 1
        for mark, first, second in zip(*(x.tolist() for x in self.places(keys))):
            at = first if (self.slots[first] == 0).any() else second
            for turn in range(500):
                free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = mark
                    break
                self.slots[at, turn % 4], mark = mark, int(self.slots[at, turn % 4])
                at ^= mark * 0x5BD1E995 & mask
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Forget keys that were inserted before."""
        for mark, first, second in zip(*(x.tolist() for x in self.places(keys))):
            at = first if (self.slots[first] == mark).any() else second
            self.slots[at, np.flatnonzero(self.slots[at] == mark)[0]] = 0


def halves(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def line_key(line: str) -> bytes | None:
    """The 128-bit key of a line, or None if it is too short to count."""
    line = line.strip(WHITE)
    return xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass").lower()) if len(line) >= MIN_CHARS else None


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys[:, 1] % np.uint64(shards)).astype(np.int32)


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def _references(filters=None, shards: int = 1):
    """Distinct (key, doc_id) of each document; with filters, only keys that may be shared."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = [(key, doc_id) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for key in dict.fromkeys(map(line_key, (text or "").split("\n"))) if key]
            if found and filters is not None:
                keys = halves(x[0] for x in found)
                shard, passed = shard_of(keys, shards), np.zeros(len(found), bool)
                for number in np.unique(shard).tolist():
                    if number in filters.value:
                        own = shard == number
                        passed[own] = CuckooFilter(np.frombuffer(filters.value[number], np.uint16)).holds(keys[own])
                found = [found[i] for i in np.flatnonzero(passed)]
            yield pd.DataFrame(found, columns=["key", "doc_id"])

    return run


def _texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.where("doc_id IS NOT NULL")


def _counts(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))


def _shared(counts: DataFrame) -> DataFrame:
    return counts.where("first_doc < last_doc").select("key")


def _sharded(keys: DataFrame, shards: int) -> DataFrame:
    """Add the shard to rows of (key, change)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(shard=shard_of(halves(batch["key"]), shards))

    return keys.mapInPandas(run, "key binary, change int, shard int")


def _built(shared: DataFrame, shards: int) -> DataFrame:
    """A filter for each shard that has shared keys."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys, size = halves(rows["key"]), len(rows)
        while not (made := CuckooFilter.sized(size)).insert(keys):
            size *= 2
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "slots": [made.slots.tobytes()]})

    return _sharded(shared.withColumn("change", F.lit(1)), shards).groupBy("shard").applyInPandas(build, FILTERS)


def _changed(index: LineIndex, references: DataFrame, counts: DataFrame) -> LineIndex:
    """The index with new references and counts; its filters learn and forget the keys whose standing changed."""

    def change(filters: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return filters
        held = CuckooFilter(np.frombuffer(filters["slots"].iloc[0], np.uint16).copy()) if len(filters) else None
        added, removed = (halves(rows["key"][rows["change"] == x]) for x in (1, -1))
        held = held or CuckooFilter.sized(len(added))
        held.delete(removed)
        slots = held.slots.tobytes() if held.insert(added) else None
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "slots": [slots]})

    before, after = _shared(index.counts), _shared(counts)
    changes = after.join(before, "key", "left_anti").withColumn("change", F.lit(1)).union(
        before.join(after, "key", "left_anti").withColumn("change", F.lit(-1)))
    changes = _sharded(changes, index.shards)
    filters = index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, FILTERS)
    filters = saved(filters, "line-filters")
    full = filters.where("slots IS NULL").select("shard")
    if not full.isEmpty():
        again = _built(after, index.shards).join(full, "shard", "left_semi")
        filters = saved(filters.where("slots IS NOT NULL").union(again), "line-filters")
    return LineIndex(references, counts, filters, index.shards)


def index_lines(docs: DataFrame) -> LineIndex:
    """An index of the lines of ``docs`` (doc_id, text)."""
    references = saved(_texts(docs).mapInPandas(_references(), REFERENCES), "line-references")
    counts = saved(_counts(references), "line-counts")
    shards = 1 + _shared(counts).count() // SHARD_KEYS
    return LineIndex(references, counts, saved(_built(_shared(counts), shards), "line-filters"), shards)


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Take in documents whose ids the index does not hold yet."""
    new = saved(_texts(docs).mapInPandas(_references(), REFERENCES), "line-references")
    counts = index.counts.union(_counts(new)).groupBy("key").agg(
        F.sum("documents").alias("documents"), F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
    return _changed(index, index.references.union(new), saved(counts, "line-counts"))


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """Let documents (doc_id) go; lines that they shared with only one other document are then its own again."""
    gone = doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    touched = saved(index.references.join(gone, "doc_id", "left_semi").select("key").distinct(), "line-keys")
    references = saved(index.references.join(gone, "doc_id", "left_anti").select("key", "doc_id"), "line-references")
    again = _counts(references.join(touched, "key", "left_semi"))
    counts = index.counts.join(touched, "key", "left_anti").union(again)
    return _changed(index, references, saved(counts, "line-counts"))


def _repeated(docs: DataFrame, index: LineIndex) -> DataFrame:
    """(doc_id, keys): the keys of each document that an earlier document holds too."""
    size = index.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    filters = None
    if size <= FILTER_BYTES:
        rows = index.filters.collect()
        filters = docs.sparkSession.sparkContext.broadcast({row["shard"]: bytes(row["slots"]) for row in rows})
    maybe = saved(_texts(docs).mapInPandas(_references(filters, index.shards), REFERENCES), "line-references")
    shared = saved(index.counts.where("first_doc < last_doc").select("key", "first_doc"), "line-keys")
    repeated = maybe.join(shared, "key").where("doc_id > first_doc")
    return repeated.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
    rows = []
    for text, dropped in zip(texts, keys):
        lines = (text or "").split("\n")
        gone = set(dropped) if dropped is not None else ()
        left = [line for line in lines if line_key(line) not in gone] if gone else lines
        rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def without_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """All columns of ``docs`` and ``lines``, a struct of the text that stays, n_lines before and n_dropped.

    ``docs`` must be in the index. A column of ``docs`` that is named ``lines`` gives way to the new one.
    """
    # marked so that a filter on the result doesn't make Spark compute it twice
    without = F.pandas_udf(_without, "text string, n_lines long, n_dropped long").asNondeterministic()
    keys = _repeated(docs, index).select(F.col("doc_id").alias("__doc"), F.col("keys").alias("__keys"))
    joined = docs.join(keys, docs["doc_id"].cast("long") == keys["__doc"], "left")
    return joined.withColumn("lines", without(F.col("text").cast("string"), "__keys")).drop("__doc", "__keys")


def corpus_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removal of shared lines leaves of each document: line counts and the digest of the text that stays."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    left = without_shared_lines(docs, index_lines(docs))
    return left.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))
