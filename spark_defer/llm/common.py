"""Reading of corpus tables, saved intermediate tables, and word hashing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.session import work_dir

#: A task keeps the values of at most this many distinct words; then it starts anew.
CACHED_WORDS = 100_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared work folder and read it back, which ends its lineage there."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class PerWord(dict):
    """The value of a function for each word, computed once while the table is below its bound."""

    def __init__(self, function: Callable[[bytes], object]):
        super().__init__()
        self.function = function

    def __missing__(self, word):
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = self.function(word)
        return value


def word_hashes() -> PerWord:
    return PerWord(xxhash.xxh3_64_intdigest)


def hash_words(words: list[bytes], hashes: PerWord) -> np.ndarray:
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    total = np.zeros(max(n, 0), np.uint64)
    if n > 0:
        for i in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(total)


#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def encoded(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return encoded(text).lower().split()


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z lower-cased."""
    return encoded(text).translate(ALNUM).split()


def slices(batches: Iterator[pd.DataFrame], chars: int = 8_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches so that no piece holds much more than ``chars`` characters of text, but one row at least."""
    for batch in batches:
        if len(batch):
            part = batch["text"].str.len().fillna(0).cumsum() // chars
            for _, piece in batch.groupby(part.to_numpy(), sort=False):
                yield piece


class WordScores(dict):
    """Sums over the words of documents of a function that gives each word a row of numbers.

    ``score`` takes a list of distinct words and returns an array with a row for each, so that it can work on many
    words at once. Its rows are kept and reused while there are not too many.
    """

    def __init__(self, score: Callable[[list[bytes]], np.ndarray]):
        super().__init__()
        self.score, self.rows = score, None

    def __missing__(self, word):
        self[word] = number = len(self)
        return number

    def totals(self, texts: list[list[bytes]]) -> np.ndarray:
        """A row of sums for each list of words."""
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.rows = None
        known = len(self)
        sizes = np.array([len(words) for words in texts], np.int64)
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
        if self.rows is None or len(self) > known:
            new = self.score(list(islice(self, known, None)))
            self.rows = new if self.rows is None else np.concatenate([self.rows, new])
        sums = np.zeros((len(texts), self.rows.shape[1]))
        filled = sizes > 0
        if filled.any():
            starts = (np.cumsum(sizes) - sizes)[filled]
            sums[filled] = np.add.reduceat(self.rows[numbers], starts, axis=0)
        return sums


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, bytes) of all words of one length after the other, the bytes as a matrix with a row for each word."""
    sizes = np.array([len(word) for word in words])
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        for some in np.array_split(places, -(-len(places) * int(size) // 10_000) or 1):
            yield some, np.frombuffer(b"".join(words[i] for i in some), np.uint8).reshape(len(some), int(size))


def bucket_of(doc_id: str, parts: int) -> Column:
    """A fixed split of documents into parts, by the checksum of their id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(parts))


def bounded_sample(rows: DataFrame, limit: int) -> pd.DataFrame:
    """About ``limit`` rows at most, chosen by a hash of doc_id, for training on the driver."""
    total = rows.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(1_000_003 * min(1.0, limit / max(total, 1)))
    return rows.where(share).limit(limit).toPandas().sort_values("doc_id", ignore_index=True)


def labelled_sample(docs: DataFrame, labels: DataFrame, name: str, limit: int) -> pd.DataFrame:
    """(doc_id, text, label) of about ``limit`` documents at most that have the label ``name``."""
    known = labels.select("doc_id", F.col(name).cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    chosen = docs.sparkSession.createDataFrame(bounded_sample(known, limit), "doc_id long, label int")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
