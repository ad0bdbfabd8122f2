"""Toxicity of documents after words in disguise are restored.

Disguised words hold digits or signs in place of letters, letters drawn out, or letters set apart. Each gives a lattice of
the letters that every character may stand for, and a Viterbi search takes the likeliest path. Its model are the
``COMMON_WORDS`` most frequent words of the whole corpus and, for all other words, the letter trigrams of the corpus. Where
letters are set apart, the search also finds where one word ends and the next begins. A logistic regression over the words of the restored text then
gives the score. It is trained on at most ``TRAIN_DOCUMENTS`` labelled documents; its vocabulary are the words
that the labels separate best.

Null and empty texts have no words and get what the bias alone gives. Without both labels to learn from, every score is
0. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import PerWord, bucket_of, documents, labelled_sample, saved, slices
from spark_defer.llm.languages import letter_words, sigmoid

TRAIN_DOCUMENTS = 6000
VOCABULARY = 400
RIDGE = 0.3
THRESHOLD = 0.3

#: The letters that digits and signs may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SIGNS = re.escape("".join(STANDS_FOR))
#: Costs as negative log-probabilities of the channel: another sign for a letter, a sign without meaning, a letter again.
SWAPPED, DROPPED, DRAWN_OUT = 1.0, 9.0, 0.5
#: Of a word that is none of the common ones, and of signs after a word that belong to no word.
UNCOMMON, AFTER, EXCLAIMED = 2.0, 7.0, 1.0
COMMON_WORDS = 20_000
SEPARATORS = " ._*-"

#: At least three single letters or signs, with one separator of the same kind between them.
APART = re.compile(rf"(?<![\w{SIGNS}])(?!_)[\w{SIGNS}]([{SEPARATORS}])(?:[\w{SIGNS}]\1)+(?!_)[\w{SIGNS}](?![\w{SIGNS}])")
#: Words with a sign or digit before, among or after their letters, or with one letter three times in a row.
MIXED = re.compile(rf"(?<![\w{SIGNS}])(?:[{SIGNS}]+(?=[^\W\d_])|[^\W\d_]+(?=[{SIGNS}]))[\w{SIGNS}]*(?<!_)")
LONG = re.compile(r"(?<![^\W\d_])[^\W\d_]*?([^\W\d_])\1\1[^\W\d_]*")
#: Quickly rules out letters set apart by spaces.
SINGLES = re.compile(r" \S \S(?!\w)")
LETTER = re.compile(r"[^\W\d_]")


def symbol(letter: str) -> int:
    """1 to 26 for a to z, 27 for all other letters; 0 is the end of a word."""
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def _letter_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in slices(batches):
        counts = Counter()
        for text in batch["text"]:
            counts.update(letter_words(text))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def _trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The counts of all trigrams, and the most frequent words with theirs."""
    total, common = np.zeros(28**3), pd.DataFrame({"word": [], "n": []})
    to_symbol = np.array([c - 96 if 97 <= c <= 122 else 27 for c in range(256)])
    for batch in batches:
        common = pd.concat([common, batch]).astype({"n": float}).nlargest(COMMON_WORDS, "n")
        text = np.frombuffer(b"\0" + b"\0\0".join(batch["word"]) + b"\0", np.uint8)
        code = np.where(text == 0, 0, to_symbol[text])
        ends = np.cumsum(batch["word"].str.len().to_numpy() + 2)
        weight = np.repeat(batch["n"].to_numpy(float), np.diff(ends, prepend=0))
        code = np.concatenate([[0], code])[: len(weight) + 1]
        total += np.bincount(code[:-2] * 784 + code[1:-1] * 28 + code[2:], weight[1:], 28**3)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"trigram": used, "word": None, "n": total[used]})
    yield common.assign(trigram=-1)[["trigram", "word", "n"]]


class LetterModel:
    """Costs of words: of the common ones as a whole, and of a letter after two others."""

    def __init__(self, costs: np.ndarray, words: dict[str, float]):
        self.costs, self.words = costs, words
        self.beginnings = {word[:i] for word in words for i in range(1, len(word) + 1)}

    def __reduce__(self):
        return LetterModel, (self.costs, self.words)


def letter_model(docs: DataFrame) -> LetterModel:
    """A model of the words of all documents; its size does not depend on them."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    words = texts.mapInPandas(_letter_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = saved(words.mapInPandas(_trigrams, "trigram long, word binary, n double"), "letters")
    rows = found.where("trigram >= 0").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    common = found.where("trigram < 0").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word", "n").toPandas()
    counts = np.full(28**3, 0.1)
    counts[rows["trigram"].to_numpy(np.int64)] += rows["n"]
    counts = counts.reshape(28, 28, 28)
    total = counts[:, 1:, 0].sum()  # every word ends once
    costs = -np.log(counts / counts.sum(axis=2, keepdims=True))
    return LetterModel(costs, {bytes(w).decode("utf-8", "replace"): float(np.log(total / n)) for w, n in zip(common["word"], common["n"])})


def lattice(word: str) -> list[list[tuple[str, float]]]:
    """For each character the letters it may stand for, with the channel's costs; an empty letter is a dropped sign.

    Where letters are set apart, a word may also end, which gives a space.
    """
    steps: list[list[tuple[str, float]]] = []
    for i, c in enumerate(word.lower()):
        if c in SEPARATORS:
            steps.append([("", 0.0), (" ", 0.0)])
            continue
        if c in STANDS_FOR:
            options = [(x, SWAPPED) for x in STANDS_FOR[c]] + [("", DROPPED)]
        else:
            options = [(c, 0.0)] if c.isalpha() else [("", DROPPED)]
        if c * 3 in word[max(i - 2, 0) : i + 3].lower() and i and word[i - 1].lower() == c:
            options += [("=" + x, DRAWN_OUT) for x, _ in options if x]  # the letter before it, drawn out
        steps.append(options)
    return steps


def steps_from(state: str, letter: str, model: LetterModel) -> Iterator[tuple[str, float]]:
    """Where a letter of the lattice leads from a state of the search, with the model's costs.

    A state is empty between words, ``.`` after a common word, ``~`` and the beginning of a common word, or the last two
    letters of any other word.
    """
    if letter == "" or letter[0] == "=":
        if letter[1:] == "" or state[-1:] == letter[1:]:
            yield state, 0.0
    elif letter == " ":
        if state and state[0] != "~":
            yield "", word_end(state, model)
    elif state != ".":
        if (state or "~")[0] == "~":
            known = (state or "~") + letter
            if known[1:] in model.beginnings:
                yield known, 0.0
        if state[:1] != "~":
            x, y = ([0, 0] + [symbol(c) for c in state])[-2:]
            yield state[-1:] + letter, model.costs[x, y, symbol(letter)]


def word_end(state: str, model: LetterModel) -> float:
    if state in ("", "."):
        return 0.0
    if state[0] == "~":
        return np.inf
    x, y = ([0, 0] + [symbol(c) for c in state])[-2:]
    return model.costs[x, y, 0] + UNCOMMON


def restore_word(word: str, model: LetterModel) -> str:
    """The likeliest letters behind disguised words, by a Viterbi search over their lattice.

    Signs at the end may stand for letters, or stay as they are when the words are likelier without them.
    """
    if not LETTER.search(word):
        return word
    paths: dict[str, tuple[float, tuple | None]] = {"": (0.0, None)}

    def ended() -> tuple[float, tuple | None]:
        return min(((cost + word_end(state, model), way) for state, (cost, way) in paths.items()), key=lambda x: x[0])

    own, without = len(word.rstrip(SEPARATORS + "".join(STANDS_FOR))), None
    for i, options in enumerate(lattice(word)):
        if i == own:
            without = ended()
        new: dict[str, tuple[float, tuple | None]] = {}
        for last, (cost, path) in paths.items():
            for letter, price in options:
                way = path if letter == "" or letter[0] == "=" else (path, letter)
                for state, more in steps_from(last, letter, model):
                    total = cost + price + more
                    if state not in new or total < new[state][0]:
                        new[state] = total, way
                    if state[:1] == "~" and state[1:] in model.words:
                        total += model.words[state[1:]]
                        if "." not in new or total < new["."][0]:
                            new["."] = total, way
        paths = new

    (cost, path), rest, letters = ended(), "", []
    if without and without[0] + (AFTER if word[own:].strip("!") else EXCLAIMED) < cost:
        path, rest = without[1], word[own:]
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters)) + rest


class Restorer:
    """Restores disguised words in texts."""

    def __init__(self, model: LetterModel):
        self.model = model
        self.tokens = PerWord(lambda token: self._restore(token, (APART, MIXED, LONG)))

    def __reduce__(self):
        return Restorer, (self.model,)

    def _restore(self, text: str, patterns: tuple[re.Pattern, ...]) -> str:
        for pattern in patterns:
            text = pattern.sub(lambda found: restore_word(found[0], self.model), text)
        return text

    def restore(self, text: str) -> str:
        if SINGLES.search(text):
            text = self._restore(text, (APART,))
        return " ".join(map(self.tokens.__getitem__, text.split(" ")))


def features(words: list[bytes]) -> set[bytes]:
    """The distinct words, and their stems: the first four bytes and a star."""
    distinct = set(words)
    return distinct | {word[:4] + b"*" for word in distinct}


class WordRegression:
    """Logistic regression over the presence of words and stems."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, words: list[bytes]) -> float:
        return float(sigmoid(np.float64(self.bias + sum(self.weights[x] for x in self.weights.keys() & features(words)))))


def fit(texts: list[list[bytes]], labels: np.ndarray) -> WordRegression:
    """Choose the words by the chi-squared statistic of their presence, then fit their weights by Newton's method."""
    present = [features(words) for words in texts]
    total, toxic = Counter(x for words in present for x in words), Counter()
    for words, label in zip(present, labels):
        if label:
            toxic.update(words)
    share = labels.mean()
    worth = {x: (toxic[x] - n * share) ** 2 / (n * share * (1 - share)) for x, n in total.items() if n > 2}
    chosen = sorted((x for x in worth if worth[x] > 15), key=lambda x: (-worth[x], x))[:VOCABULARY]
    at = {x: i for i, x in enumerate(chosen)}
    data = np.zeros((len(texts), len(chosen)), np.float32)
    for row, words in zip(data, present):
        row[[at[x] for x in words & at.keys()]] = 1
    data = np.concatenate([data, np.ones((len(data), 1), np.float32)], axis=1).astype(float)
    weights, ridge = np.zeros(data.shape[1]), np.diag([*[RIDGE] * len(chosen), 1e-6])
    for _ in range(12):
        chance = sigmoid(data @ weights)
        curve = (data * (chance * (1 - chance))[:, None]).T @ data + ridge
        weights -= np.linalg.solve(curve, data.T @ (chance - labels) + ridge @ weights)
    return WordRegression(dict(zip(chosen, weights.tolist())), float(weights[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, restorer: Restorer) -> WordRegression | None:
    """A regression trained on documents (doc_id, text) and labels (doc_id, toxic); None without both labels."""
    rows = labelled_sample(docs, labels, "toxic", TRAIN_DOCUMENTS)
    if rows["label"].nunique() < 2:
        return None
    return fit([letter_words(restorer.restore(text or "")) for text in rows["text"]], rows["label"].to_numpy())


def with_toxicity(docs: DataFrame, restorer: Restorer, regression: WordRegression | None) -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, a struct of the restored text and its score; such a column gives way."""
    shared = docs.sparkSession.sparkContext.broadcast((restorer, regression))

    def score(texts: pd.Series) -> pd.DataFrame:
        restorer, regression = shared.value
        restored = [restorer.restore(text or "") for text in texts]
        scores = [regression.score(letter_words(text)) if regression else 0.0 for text in restored]
        return pd.DataFrame({"restored": pd.Series(restored, dtype=object), "score": pd.Series(scores, dtype=float)})

    return docs.withColumn("toxicity", F.pandas_udf(score, "restored string, score double")(F.col("text").cast("string")))


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the documents is held out from training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels, held_out = spark.read.parquet(f"{data_dir}/labels.parquet"), bucket_of("doc_id", 4) == 2
    restorer = Restorer(letter_model(docs))
    scored = with_toxicity(docs, restorer, learn_toxicity(docs, labels.where(~held_out), restorer))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
