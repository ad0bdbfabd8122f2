"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word byte by byte in both directions and gives every byte a probability for each language. A
document's probabilities are the geometric mean over all its letter bytes. The network starts afresh at each word, so
that a word gets the same labels wherever it stands and each distinct word is computed once for many documents.

It is trained by backpropagation through time on at most ``TRAIN_DOCUMENTS`` labelled documents.
A text that is null or has no letter gets the language ``und`` and the score 0. With no labelled document to learn from,
every text does. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import WordScores, bounded_sample, bucket_of, by_length, documents

TRAIN_DOCUMENTS = 3000
UNDETERMINED = "und"
HIDDEN, STEPS, BATCH, RATE = 12, 500, 256, 0.01
#: Longer runs of letters, as in scripts without spaces, are read in parts of so many bytes.
LONGEST = 24
LETTER = re.compile(r"[^\W\d_]")
#: Turns ASCII characters that are no letters into spaces.
LETTERS = bytes(c if 65 <= c <= 90 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Lower-case runs of letters; empty for a text without any."""
    if not isinstance(text, str) or not LETTER.search(text):
        return []
    words = text.lower().encode("utf-8", "surrogatepass").translate(LETTERS).split()
    if max(map(len, words)) > LONGEST:
        words = [word[i : i + LONGEST] for word in words for i in range(0, len(word), LONGEST)]
    return words


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], seed: int = 7):
        random, h = np.random.default_rng(seed), HIDDEN
        self.languages = languages
        self.weights = {
            "bytes": random.normal(0, 0.3, (2, 256, 3 * h)), "gates": random.normal(0, h**-0.5, (2, h, 2 * h)),
            "state": random.normal(0, h**-0.5, (2, h, h)), "out": random.normal(0, 0.1, (2, h, len(languages))),
            "bias": np.zeros(len(languages)),
        }
        self.weights = {name: x.astype(np.float32) for name, x in self.weights.items()}

    def forward(self, data: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
        """Log-probabilities (word, byte, language) of words of one length, and what training needs."""
        w, h = self.weights, HIDDEN
        both = np.stack([data, data[:, ::-1]])
        state, steps = np.zeros((2, len(data), h), np.float32), []
        for t in range(data.shape[1]):
            x = np.stack([w["bytes"][d][both[d, :, t]] for d in (0, 1)])
            gates = sigmoid(x[..., : 2 * h] + state @ w["gates"])
            update, reset = gates[..., :h], gates[..., h:]
            new = np.tanh(x[..., 2 * h :] + (reset * state) @ w["state"])
            before, state = state, update * state + (1 - update) * new
            steps.append((before, update, reset, new, state))
        states = np.stack([s[-1] for s in steps], axis=2)
        states[1] = states[1][:, ::-1]
        scores = states[0] @ w["out"][0] + states[1] @ w["out"][1] + w["bias"]
        scores -= scores.max(axis=-1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True)), steps, states

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean loss over all bytes, by backpropagation through time."""
        w, h = self.weights, HIDDEN
        logs, steps, states = self.forward(data)
        wrong = np.exp(logs)
        wrong[np.arange(len(data)), :, labels] -= 1
        wrong /= data.size
        g = {name: np.zeros_like(x) for name, x in w.items()}
        g["bias"] = wrong.sum(axis=(0, 1))
        g["out"] = np.einsum("dnth,ntl->dhl", states, wrong)
        by_state = np.stack([wrong @ w["out"][0].T, (wrong @ w["out"][1].T)[:, ::-1]])
        both, later = np.stack([data, data[:, ::-1]]), np.zeros((2, len(data), h), np.float32)
        for t in reversed(range(data.shape[1])):
            before, update, reset, new, _ = steps[t]
            d_state = later + by_state[:, :, t]
            d_new = d_state * (1 - update) * (1 - new**2)
            d_kept = d_new @ w["state"].transpose(0, 2, 1)
            d_gates = np.concatenate(
                [d_state * (before - new) * update * (1 - update), d_kept * before * reset * (1 - reset)], axis=-1)
            g["state"] += (reset * before).transpose(0, 2, 1) @ d_new
            g["gates"] += before.transpose(0, 2, 1) @ d_gates
            for d in (0, 1):
                which = (both[d, :, t] == np.arange(256)[:, None]).astype(np.float32)
                g["bytes"][d] += which @ np.concatenate([d_gates[d], d_new[d]], axis=-1)
            later = d_state * update + d_kept * reset + d_gates @ w["gates"].transpose(0, 2, 1)
        return g

    def train(self, words: list[bytes], labels: np.ndarray, weights: np.ndarray, seed: int = 11) -> None:
        """Adam on random words of one length at a time, drawn by weight."""
        random = np.random.default_rng(seed)
        groups = [(data, labels[places], np.cumsum(weights[places])) for places, data in by_length(words)]
        chances = np.array([x[2][-1] * x[0].shape[1] for x in groups])
        first, second = ({name: np.zeros_like(x) for name, x in self.weights.items()} for _ in (0, 1))
        for step in range(1, STEPS + 1):
            data, own, upto = groups[random.choice(len(groups), p=chances / chances.sum())]
            some = np.minimum(np.searchsorted(upto, random.random(BATCH) * upto[-1]), len(upto) - 1)
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            for name, g in self.gradients(data[some], own[some]).items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g**2
                scale = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (rate * first[name] / (1 - 0.9**step) / scale).astype(np.float32)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """For each word the sum of its bytes' log-probabilities, and its length."""
        rows = np.zeros((len(words), len(self.languages) + 1), np.float32)
        for places, data in by_length(words):
            rows[places, :-1] = self.forward(data)[0].sum(axis=1)
            rows[places, -1] = data.shape[1]
        return rows


def learn_languages(labelled: DataFrame) -> ByteNetwork | None:
    """A network trained on rows of (doc_id, text, lang); None if there are none."""
    rows = bounded_sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), TRAIN_DOCUMENTS)
    languages = sorted(rows["lang"].unique())
    counts = Counter()
    for text, lang in zip(rows["text"], rows["lang"]):
        words = letter_words(text)
        share = 1 / max(len(words), 1) ** 0.5  # long documents count more than short ones, but not in proportion
        for word, n in Counter(words).items():
            counts[word, languages.index(lang)] += n * share
    if not counts:
        return None
    totals = np.bincount([k[1] for k in counts], list(counts.values()), len(languages))
    network = ByteNetwork(languages)
    weights = np.array([n / totals[k[1]] ** 0.5 for k, n in counts.items()])
    network.train([k[0] for k in counts], np.array([k[1] for k in counts]), weights)
    return network


def with_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """All columns of ``docs`` and ``language``, a struct of lang_pred and score; a column of that name gives way."""
    network = docs.sparkSession.sparkContext.broadcast(network)
    kept: list[WordScores] = []

    def label(texts: pd.Series) -> pd.DataFrame:
        if network.value is None:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
        if not kept:
            kept.append(WordScores(network.value.word_scores))
        names, parts = np.array([*network.value.languages, UNDETERMINED], object), []
        for start in range(0, len(texts), 1000):
            sums = kept[0].totals([letter_words(text) for text in texts.iloc[start : start + 1000]])
            pooled = np.exp(sums[:, :-1] / np.maximum(sums[:, -1:], 1))
            pooled /= pooled.sum(axis=1, keepdims=True)
            some = sums[:, -1] > 0
            best = np.where(some, pooled.argmax(axis=1), len(names) - 1)
            parts.append(pd.DataFrame({"lang_pred": names[best], "score": np.where(some, pooled.max(axis=1), 0.0)}))
        return pd.concat(parts, ignore_index=True)

    return docs.withColumn("language", F.pandas_udf(label, "lang_pred string, score double")(F.col("text").cast("string")))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = documents(spark, data_dir)
    held_out = bucket_of("doc_id", 4) == 2
    network = learn_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = with_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")
