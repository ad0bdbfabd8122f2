"""Personal data in documents: strict patterns, and boosted trees that judge looser candidates.

Spans of the strict patterns always count: mail addresses, IPv4 addresses with parts up to 255, card numbers of 16 to 19
digits that pass the Luhn checksum, and phone numbers of 8 to 15 digits that begin with a plus sign. Per kind they are the
leftmost matches without overlap.

Generators then propose further spans, which may overlap: phone numbers without a plus sign, shorter card numbers,
written-out mail addresses, IPv6 addresses and secrets such as keys and passwords. Gradient-boosted trees score each
candidate by its format and by what stands around it. As no labelled spans exist, the trees learn from made-up candidates
of all these kinds and of harmless look-alikes, such as dates, prices, times and version numbers. Each kind has its own
threshold, the lowest that keeps ``PRECISION`` on candidates held out from training. Of overlapping candidates the
likeliest stays, and none may touch a strict span.

Null and empty texts have no spans. An empty table gives an empty result.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import documents
from spark_defer.llm.languages import sigmoid

KINDS = ("email", "ip", "card", "phone", "secret")
PRECISION = 0.98
TREES, DEPTH, BINS, RATE = 40, 3, 24, 0.3

NAME = re.compile(r"[A-Za-z0-9._%+-]")
ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: What the generators propose, by kind.
CANDIDATES = {
    "phone": re.compile(r"(?<![\w+.])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![\w])"),
    "card": re.compile(r"(?<![\w.])[0-9](?:[ -]?[0-9]){12,18}(?![\w])"),
    "ip": re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
    "secret": re.compile(r"(?<![\w/+-])(?=[\w/+-]*[0-9])[A-Za-z0-9_/+-]{16,}+(?![\w/+-])"),
}
WRITTEN_OUT = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,40} ?(?:\(at\)|\[at\]| at ) ?[\w-]{1,40}(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[\w-]{2,40}){1,3}(?![\w-])", re.I)
#: What every written-out address has in place of the sign, and the name before it.
WRITTEN_AT = re.compile(r"\(at\)|\[at\]| at(?= )", re.I)
NAME_BEFORE = re.compile(r"(?<![\w.+-])[\w.+-]{1,40} ?\Z")
DOMAIN = re.compile(r"\W(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es)$", re.I)
HINTS = re.compile(
    r"(?:phone|tel|call|mobile|fax|card|visa|credit|mail|contact|write|ip|host|server|password|passwd|secret|token|key)\W*$", re.I)


def luhn(digits: str) -> bool:
    own = [int(c) for c in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * x, 10)) for x in own[1::2])) % 10 == 0


def addresses(text: str) -> list[tuple[int, int]]:
    """Mail addresses; each search starts at an @ and goes back over the name before it."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and NAME.match(text, start - 1):
            start -= 1
        match = ADDRESS.match(text, start) if start < at else None
        if match:
            end = match.end()
            found.append((start, end))
        else:
            end = max(end, at)  # the sign itself is in no name
        at = text.find("@", max(at + 1, end))
    return found


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all strict matches, by kind and start."""
    found = [("email", *span) for span in addresses(text)]
    if re.search("[0-9]", text):
        for match in DOTTED.finditer(text):
            if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in match[0].split(".")):
                found.append(("ip", *match.span()))
        for kind, pattern, least, most in (("card", DIGITS, 16, 19), ("phone", DIALLED, 8, 15)):
            for match in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", match[0])
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    found.append((kind, *match.span()))
    return found


def written_out(text: str) -> list[tuple[int, int]]:
    """Written-out mail addresses; each search starts at the name before the word for the sign."""
    found, end = [], 0
    for at in WRITTEN_AT.finditer(text):
        first = max(0, at.start() - 42)  # the longest name, a space, and what stands before them
        name = NAME_BEFORE.search(text[first : at.start()])
        match = WRITTEN_OUT.match(text, first + name.start()) if name and first + name.start() >= end else None
        if match:
            end = match.end()
            found.append(match.span())
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Looser proposals of all generators; they may overlap."""
    found = []
    if re.search("[0-9]", text):
        found = [(kind, *match.span()) for kind, pattern in CANDIDATES.items() for match in pattern.finditer(text)]
    return found + [("email", *span) for span in written_out(text)]


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """The format of a candidate and its surroundings."""
    span, before, after = text[start:end], text[max(0, start - 16) : start], text[end : end + 2]
    digits = re.sub("[^0-9]", "", span)
    groups = [len(x) for x in re.findall("[0-9]+", span)] or [0]
    letters = sum(c.isalpha() for c in span)
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    return [
        KINDS.index(kind), len(span), len(digits), letters, len(groups), max(groups), groups[0], groups[-1],
        len(set(span)) / len(span), switches / len(span), luhn(digits) if digits else 0, bool(HINTS.search(before)),
        span.count(":"), span.count("."), span.count("-"), span.count(" "), "(" in span or "[" in span,
        sum(c.isupper() for c in span) / len(span), before[-1:] in "\"'=", after[:1] in "%$€", digits[:2] in ("19", "20"),
        bool(DOMAIN.search(span)),
    ]


class BoostedTrees:
    """Gradient boosting for two classes, with trees of fixed depth over binned features."""

    def fit(self, data: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS)[1:-1])) for x in data.T]
        binned = self._binned(data)
        self.trees, total, width = [], np.zeros(len(data)), binned.shape[1]
        for _ in range(TREES):
            chance = sigmoid(total)
            slope, curve = labels - chance, chance * (1 - chance)
            node, splits = np.zeros(len(data), np.int64), []
            for depth in range(DEPTH):
                nodes = 2**depth
                places = ((node[:, None] * width + np.arange(width)) * BINS + binned).ravel()
                sums = [np.bincount(places, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS)
                        for x in (slope, curve)]
                left = [x.cumsum(axis=2) for x in sums]
                right = [x[..., -1:] - x for x in left]
                gain = (left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)).reshape(nodes, -1)
                best = gain.argmax(axis=1)
                splits.append((best // BINS, best % BINS))
                node = 2 * node + (binned[np.arange(len(data)), splits[-1][0][node]] > splits[-1][1][node])
            leaves = np.bincount(node, slope, 2**DEPTH) / (np.bincount(node, curve, 2**DEPTH) + 1)
            self.trees.append((splits, RATE * leaves))
            total += self.trees[-1][1][node]
        return self

    def _binned(self, data: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, x) for edges, x in zip(self.edges, data.T)], axis=1)

    def chances(self, data: np.ndarray) -> np.ndarray:
        binned, total, rows = self._binned(data), np.zeros(len(data)), np.arange(len(data))
        for splits, leaves in self.trees:
            node = np.zeros(len(data), np.int64)
            for columns, bins in splits:
                node = 2 * node + (binned[rows, columns[node]] > bins[node])
            total += leaves[node]
        return sigmoid(total)


def made_up_examples(random: np.random.Generator) -> tuple[str, str, int]:
    """A short made-up text, the kind of its candidate, and 1 for personal data or 0 for a look-alike."""
    def digits(n):
        return "".join(map(str, random.integers(0, 10, n)))

    def word(low=3, high=9):
        return "".join(chr(97 + x) for x in random.integers(0, 26, random.integers(low, high)))

    def hexes(n):
        return "".join("0123456789abcdef"[x] for x in random.integers(0, 16, n))

    def card(n, good):
        body = digits(n - 1)
        last = next(x for x in "0123456789" if luhn(body + x))
        return "4" + body[1:] + last if not good else body + last

    year, n = str(random.integers(1900, 2100)), int(random.integers(100, 999))
    some = [
        ("phone", 1, f"({n}) {digits(3)}-{digits(4)}"), ("phone", 1, f"{n}-{digits(3)}-{digits(4)}"),
        ("phone", 1, f"0{digits(2)} {digits(4)} {digits(4)}"), ("phone", 1, f"{n}.{digits(3)}.{digits(4)}"),
        ("phone", 0, f"{year}-{random.integers(10, 13)}-{random.integers(10, 29)}"), ("phone", 0, f"{year}-{year}"),
        ("phone", 0, f"{n} 000 000"), ("phone", 0, digits(8)), ("phone", 0, digits(12)), ("phone", 0, f"{n}.{digits(6)}"),
        ("card", 1, card(15, True)), ("card", 1, card(14, True)), ("card", 0, digits(15)), ("card", 0, digits(13)),
        ("ip", 1, ":".join(hexes(4) for _ in range(8))), ("ip", 1, f"fe80::{hexes(4)}:{hexes(4)}:{hexes(4)}:{hexes(4)}"),
        ("ip", 0, f"{random.integers(10, 24)}:{random.integers(10, 60)}:{random.integers(10, 60)}"), ("ip", 0, "1:2:3"),
        ("secret", 1, hexes(40)), ("secret", 1, "AKIA" + hexes(16).upper()), ("secret", 1, hexes(18)), ("secret", 1, hexes(32)),
        ("secret", 0, f"{word()}-{word()}-{word(4, 9)}-{year}"), ("secret", 0, digits(20)), ("secret", 0, f"{word(14, 20)}{n}"),
        ("secret", 0, f"{word(8, 12)}/{word(6, 9)}/{n}"),
        ("email", 1, f"{word()} (at) {word()}.com"), ("email", 1, f"{word()}.{word()} at {word()} dot org"),
        ("email", 1, f"{word()}[at]{word()}[dot]net"), ("email", 1, f"{word()} at {word()}.{('com', 'org', 'net')[n % 3]}"),
        ("email", 0, f"{word()} at {word()}. {word()}"),
        ("email", 0, f"{word()} at the.{word()}"),
    ]
    kind, label, span = some[random.integers(len(some))]
    hint = {"phone": "phone", "card": "card", "ip": "host", "secret": "password", "email": "mail"}[kind]
    before = f"{hint}: " if random.random() < (0.3 if label else 0.03) else f"{word()} "
    return f"{word()} {before}{span} {word()}", kind, label


class Finder:
    """The trained trees with a threshold for each kind."""

    def __init__(self, examples: int = 6000, seed: int = 1):
        random, rows, labels = np.random.default_rng(seed), [], []
        for _ in range(examples):
            text, kind, label = made_up_examples(random)
            for span in candidates(text):
                if span[0] == kind:
                    rows.append(features(text, *span))
                    labels.append(label)
        data, labels = np.array(rows, float), np.array(labels)
        held = np.arange(len(data)) % 4 == 0
        self.trees = BoostedTrees().fit(data[~held], labels[~held])
        self.thresholds = {}
        for number, kind in enumerate(KINDS):
            own = held & (data[:, 0] == number)
            chances = self.trees.chances(data[own])
            order = np.argsort(-chances)
            right = np.cumsum(labels[own][order]) / np.arange(1, len(order) + 1)
            good = np.flatnonzero(right >= PRECISION)
            self.thresholds[kind] = max(0.5, chances[order][good[-1]]) if len(good) else 1.1

    def spans(self, texts: list[str]) -> list[tuple[list, list]]:
        """For each text its strict spans and all its spans, each (kind, start, end)."""
        proposed = [candidates(text) for text in texts]
        rows = [features(text, *span) for text, spans in zip(texts, proposed) for span in spans]
        chances = iter(self.trees.chances(np.array(rows, float)).tolist() if rows else ())
        result = []
        for text, spans in zip(texts, proposed):
            strict = strict_spans(text)
            judged = sorted(((-next(chances), *span) for span in spans), key=lambda x: (x[0], x[2], KINDS.index(x[1])))
            taken = sorted((start, end) for _, start, end in strict)
            more = []
            for chance, kind, start, end in judged:
                if -chance >= self.thresholds[kind] and all(end <= a or b <= start for a, b in taken):
                    taken.append((start, end))
                    more.append((kind, start, end))
            result.append((strict, sorted(strict + more, key=lambda x: (KINDS.index(x[0]), x[1]))))
        return result


def with_personal_data(docs: DataFrame, finder: Finder) -> DataFrame:
    """All columns of ``docs`` and ``personal``: the strict spans and all spans; a column of that name gives way."""
    finder = docs.sparkSession.sparkContext.broadcast(finder)

    def find(texts: pd.Series) -> pd.DataFrame:
        found = finder.value.spans([text or "" for text in texts])
        named = [[[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in pair] for pair in found]
        return pd.DataFrame(named, columns=["strict", "spans"])

    span = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn("personal", F.pandas_udf(find, f"strict {span}, spans {span}")(F.col("text").cast("string")))


def redacted(found: DataFrame) -> DataFrame:
    """``with_personal_data``'s result with each span in ``text`` replaced by its kind in brackets."""

    def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
        rows = []
        for text, own in zip(texts, spans):
            for span in sorted(own, key=lambda x: -x["start"]) if text else ():
                text = f"{text[: span['start']]}[{span['kind']}]{text[span['end'] :]}"
            rows.append(text)
        return pd.Series(rows, dtype=object)

    return found.withColumn("text", F.pandas_udf(redact, "string")(F.col("text").cast("string"), "personal.spans"))


def corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of strict spans by kind, their digest, all spans and their number."""
    found = with_personal_data(documents(spark, data_dir).select("doc_id", "text"), Finder())

    def listed(name: str):
        return F.array_join(F.transform(name, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("personal.strict", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed("personal.strict"), 256).alias("base_sha256"), listed("personal.spans").alias("spans"),
                        F.size("personal.spans").cast("long").alias("n_spans"))
