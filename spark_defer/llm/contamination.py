"""Benchmark passages in training documents: find them, then remove their words or whole documents.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased. Each benchmark item
gives its windows of 13 consecutive words; an item of fewer words is one window, and one without words gives none. Every
document word inside an occurrence of a window is hit. A document is contaminated when at least a twentieth of its
words are hit.

The windows go to the tasks as a broadcast hash set. A window of 13 words that starts anywhere covers one of the runs of
4 words that start at every tenth word, so only those runs are looked up at first; documents with a match are scanned
window by window, and each window found by its hash is compared word for word. Benchmarks of more than ``BLOCK_CHARS``
characters are scanned in blocks, one after the other, so that the broadcast stays bounded.

Null and empty texts have no words and are not contaminated. Repeated items count once by item_id, and items with a null
item_id mark words but are not listed. Each row of documents is judged by itself, also where a doc_id repeats.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import alnum_words, documents, hash_words, run_hashes, saved, word_hashes

WINDOW = 13
ANCHOR = 4
#: A document is contaminated if its hit words times this are at least its words.
SHARE = 20
BLOCK_CHARS = 20_000_000

FOUND = "n_words long, hits array<int>, items array<string>"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Windows:
    """The windows of benchmark items by length, and the anchors that every occurrence must cover.

    All words stand once in one array of bytes. A window is an entry in flat arrays: its hash, its item and its first word.
    That takes some ten bytes for each character of the benchmark.
    """

    def __init__(self, items: list[tuple[str | None, str | None]]):
        hashes, texts, sizes, at = word_hashes(), [], [], 0
        self.names = [name for name, _ in items]
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = defaultdict(list)
        runs: dict[int, list[np.ndarray]] = defaultdict(list)
        for item, (_, text) in enumerate(items):
            words = alnum_words(text)
            if not words:
                continue
            own = hash_words(words, hashes)
            length = min(WINDOW, len(words))
            keys = run_hashes(own, length)
            found[length].append((keys, np.full(len(keys), item, np.int32), at + np.arange(len(keys))))
            runs[length].append(run_hashes(own, min(ANCHOR, length)))
            texts.append(b" ".join(words) + b" ")
            sizes.append(np.array([len(word) + 1 for word in words]))
            at += len(words)
        self.text = b"".join(texts)
        self.starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1, np.int64)
        self.lengths = {}
        for length, windows in found.items():
            keys, items_of, places = map(np.concatenate, zip(*windows))
            order = np.argsort(keys, kind="stable")
            self.lengths[length] = np.unique(np.concatenate(runs[length])), keys[order], items_of[order], places[order]

    def find(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Positions of hit words, ascending, and the items whose windows occur."""
        hit, names = np.zeros(len(words), bool), set()
        for length, (anchors, keys, items, places) in self.lengths.items():
            anchor = min(ANCHOR, length)
            if length > len(words) or not held(run_hashes(hashes, anchor)[:: length - anchor + 1], anchors).any():
                continue
            runs = run_hashes(hashes, length)
            for start in np.flatnonzero(held(runs, keys)).tolist():
                text = b" ".join(words[start : start + length]) + b" "
                first, end = np.searchsorted(keys, runs[start]), np.searchsorted(keys, runs[start], "right")
                for i in range(first, end):
                    place = self.starts[places[i]]
                    if self.text[place : place + len(text)] == text:
                        hit[start : start + length] = True
                        names.add(self.names[items[i]])
        return np.flatnonzero(hit), names


def held(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values an ascending array holds."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _finder(windows):
    def find(texts: pd.Series) -> pd.DataFrame:
        hashes, rows = word_hashes(), []
        for text in texts:
            words = alnum_words(text)
            hits, names = windows.value.find(words, hash_words(words, hashes))
            rows.append((len(words), hits, sorted(x for x in names if x is not None)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return F.pandas_udf(find, FOUND)


def with_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``found``: n_words, the positions of hit words, and the item_ids found, as strings.

    A column of ``docs`` that is named ``found`` gives way to the new one.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        rows = [tuple(row) for row in items.where(block == number).distinct().collect()]
        find = _finder(spark.sparkContext.broadcast(Windows(rows)))
        text = F.col("text").cast("string")
        if number == 0:
            docs = docs.withColumn("found", find(text))
            continue
        docs = saved(docs, "contamination").withColumn("__more", find(text))
        both = [F.array_sort(F.array_union(f"found.{x}", f"__more.{x}")).alias(x) for x in ("hits", "items")]
        docs = docs.withColumn("found", F.struct("found.n_words", *both)).drop("__more")
    return docs


def contaminated(found: str = "found"):
    """Whether the hit words are at least a twentieth of a document's words."""
    hits = F.size(f"{found}.hits")
    return (hits > 0) & (SHARE * hits >= F.col(f"{found}.n_words"))


def _without_words(texts: pd.Series, hits: pd.Series) -> pd.Series:
    def cut(text, places):
        if text is None or len(places) == 0:
            return text
        spans, gone = [m.span() for m in WORD.finditer(text)], set(places.tolist())
        parts, at = [], 0
        for i in sorted(gone):
            if i - 1 not in gone:
                parts.append(text[at : spans[i][0]])
            at = spans[i][1]
        return "".join(parts) + text[at:]

    return pd.Series([cut(text, places) for text, places in zip(texts, hits)], dtype=object)


def without_hits(found: DataFrame) -> DataFrame:
    """``with_contamination``'s result with hit words cut from ``text``, together with what stands between them."""
    cut = F.pandas_udf(_without_words, "string")
    return found.withColumn("text", cut(F.col("text").cast("string"), "found.hits"))


def corpus_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark table's items, and whether that makes it unfit for training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = with_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )
