"""Quality of documents by supervised subword embeddings.

Each word, each run of 3 and 4 bytes of it with its ends marked, and each pair of neighbouring words has a learned vector in
a hashed table. All pairs of equal neighbours also share one. A document is the average of all its vectors; a softmax over that average gives the probability of good quality. Vectors
and softmax are trained together by stochastic gradient descent on at most ``TRAIN_DOCUMENTS`` labelled documents.

A null or empty text has no vectors and gets what the bias alone gives. Without both labels to learn from, every score is
0.5. An empty table gives an empty result.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import PerWord, WordScores, bucket_of, by_length, documents, encoded, hash_words, labelled_sample, mix
from spark_defer.llm.common import run_hashes, word_hashes

TRAIN_DOCUMENTS = 3000
BUCKETS, DIMENSIONS, EPOCHS, RATE = 1 << 16, 8, 6, 0.5
GRAMS = (3, 4)
THRESHOLD = 0.3
#: Small samples are read more than EPOCHS times, until so many documents were seen.
LEAST_STEPS = 15_000
PAIR = b"\x02\x02"


def subwords(data: np.ndarray) -> np.ndarray:
    """Table rows (word, feature) for words of one length, given as bytes."""
    ends = np.ones((len(data), 1), np.uint8)  # a byte that no word holds, as words stand between white space
    marked = np.concatenate([ends, data, ends], axis=1).astype(np.uint64)
    found = []
    for size in (*GRAMS, marked.shape[1]):
        total = np.zeros((len(data), max(marked.shape[1] - size + 1, 0)), np.uint64)
        for i in range(size if total.size else 0):
            total = total * np.uint64(1_000_003) + marked[:, i : i + total.shape[1]]
        found.append(mix(total + np.uint64(size in GRAMS)) % np.uint64(BUCKETS))
    return np.concatenate(found, axis=1).astype(np.int64)


def word_pairs(words: list[bytes], hashes: PerWord) -> np.ndarray:
    """Table rows of all pairs of neighbouring words."""
    return (run_hashes(hash_words(words, hashes), 2) % np.uint64(BUCKETS)).astype(np.int64)


class SubwordClassifier:
    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.out, self.bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)

    def chances(self, averages: np.ndarray) -> np.ndarray:
        scores = averages @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def train(self, texts: list[list[bytes]], labels: np.ndarray, seed: int = 3) -> None:
        words = list({word for text in texts for word in text})
        features: dict[bytes, np.ndarray] = {}
        for places, data in by_length(words):
            features.update((words[i], row) for i, row in zip(places, subwords(data)))
        bags, hashes = [], word_hashes()
        for text in texts:
            rows = np.concatenate([*[features[word] for word in text], word_pairs(text, hashes)])
            ids, counts = np.unique(rows, return_counts=True)
            bags.append((ids, (counts / max(len(rows), 1)).astype(np.float32)))
        random = np.random.default_rng(seed)
        epochs = max(EPOCHS, LEAST_STEPS // len(bags))
        for epoch in range(epochs):
            for i in random.permutation(len(bags)):
                (ids, shares), rate = bags[i], RATE * (1 - epoch / epochs)
                average = shares @ self.vectors[ids]
                wrong = self.chances(average) - np.eye(2, dtype=np.float32)[labels[i]]
                self.vectors[ids] -= rate * shares[:, None] * (self.out @ wrong)
                self.out -= rate * np.outer(average, wrong)
                self.bias -= 0.1 * rate * wrong

    def word_vectors(self, words: list[bytes]) -> np.ndarray:
        """For each word the sum of its vectors, and how many they are."""
        rows = np.zeros((len(words), DIMENSIONS + 1), np.float32)
        for places, data in by_length(words):
            ids = subwords(data)
            rows[places, :-1] = self.vectors[ids].sum(axis=1)
            rows[places, -1] = ids.shape[1]
        return rows

    def pair_vectors(self, words: list[bytes], hashes: PerWord) -> np.ndarray:
        """The sum of the vectors of all word pairs of a text, and how many they are."""
        ids = word_pairs(words, hashes)
        return np.append(self.vectors[ids].sum(axis=0), len(ids))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, and a mark for each pair of equal neighbours."""
    words = encoded(text).split()
    return words + [PAIR] * sum(map(eq, words, words[1:]))


def learn_quality(docs: DataFrame, labels: DataFrame) -> SubwordClassifier | None:
    """A classifier trained on documents (doc_id, text) and labels (doc_id, quality); None without both labels."""
    rows = labelled_sample(docs, labels, "quality", TRAIN_DOCUMENTS)
    if rows["label"].nunique() < 2:
        return None
    classifier = SubwordClassifier()
    classifier.train([words_of(text) for text in rows["text"]], rows["label"].to_numpy())
    return classifier


def with_quality(docs: DataFrame, classifier: SubwordClassifier | None) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``; a column of that name gives way."""
    model = docs.sparkSession.sparkContext.broadcast(classifier)
    kept: list[WordScores] = []
    hashes = word_hashes()

    def score(texts: pd.Series) -> pd.Series:
        if model.value is None:
            return pd.Series(np.full(len(texts), 0.5))
        if not kept:
            kept.append(WordScores(model.value.word_vectors))
        found = [np.zeros(0)]
        for start in range(0, len(texts), 1000):
            words = [words_of(text) for text in texts.iloc[start : start + 1000]]
            sums = kept[0].totals(words) + [model.value.pair_vectors(own, hashes) for own in words]
            found.append(model.value.chances(sums[:, :-1] / np.maximum(sums[:, -1:], 1))[:, 1])
        return pd.Series(np.concatenate(found))

    return docs.withColumn("quality_score", F.pandas_udf(score, "double")(F.col("text").cast("string")))


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the documents is held out from training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels, held_out = spark.read.parquet(f"{data_dir}/labels.parquet"), bucket_of("doc_id", 5) == 0
    scored = with_quality(docs, learn_quality(docs, labels.where(~held_out)))
    predicted = (F.col("quality_score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), predicted.alias("predicted"))
