"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

A text is split like the tokenizers library splits it; the token ids are the same. Each piece is encoded in one forward
walk: an Aho-Corasick automaton gives the longest token at every position, and the walk takes it if it can stand after
the token before it. If no token fits, the walk steps back and takes a shorter one. Two tokens are compatible if merging
in order of rank would never join bytes across their border, which follows from their merges alone, so that the result
is exact. Decoding copies each token's bytes from one buffer by a table of offsets.

Null and empty texts have no tokens. Special tokens that stand in a text get their ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import PerWord, documents, slices

#: The public split pattern of byte-level vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same split for texts of ASCII and Latin letters only, which the standard library does faster.
LATIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ɏ]*")
LATIN_PIECES = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\sA-Za-z0-9À-ÖØ-öø-ɏ]+|\s+(?!\S)|\s+")


def split(text: str) -> list[str]:
    return (LATIN_PIECES if LATIN.fullmatch(text) else PIECES).findall(text)


def printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary; ``spec`` is the content of a tokenizers JSON file."""

    def __init__(self, spec: str):
        self.spec = spec
        model, to_byte = json.loads(spec), printable_bytes()
        vocabulary = {bytes(to_byte[c] for c in word): i for word, i in model["model"]["vocab"].items()
                      if all(c in to_byte for c in word)}
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.special_in = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = (bytes(to_byte[c] for c in x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b = vocabulary[left], vocabulary[right]
            self.merges[a, b] = rank
            self.parts.setdefault(vocabulary[left + right], (rank, a, b))
        self.tokens = {i: word for word, i in vocabulary.items()} | {i: x.encode() for x, i in self.special.items()}
        self.automaton = ahocorasick.Automaton()
        for word, i in vocabulary.items():
            if len(word) == 1 or i in self.parts:
                self.automaton.add_word(word.decode("latin-1"), (i, len(word)))
        self.automaton.make_automaton()
        self.shorter = {i: self._shorter(word, vocabulary) for word, i in vocabulary.items()}
        self.ends, self.beginnings = (PerWord(lambda x, side=side: self._border(x, side)) for side in (2, 1))
        self.compatible = PerWord(self._fits)
        self.pieces = PerWord(lambda piece: np.array(self.encode_piece(piece), np.int32).tobytes())
        self.lengths = {i: len(word) for i, word in self.tokens.items()}

    def __reduce__(self):
        return BytePairs, (self.spec,)

    def _shorter(self, word: bytes, vocabulary: dict[bytes, int]) -> int | None:
        """The next shorter token that begins the same way."""
        return next((vocabulary[word[:n]] for n in range(len(word) - 1, 0, -1)
                     if word[:n] in vocabulary and (n == 1 or vocabulary[word[:n]] in self.parts)), None)

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one end (1: left, 2: right) while the token grows, each with the rank that absorbs it."""
        found: list[tuple[int, float]] = [(token, float("inf"))]
        while token in self.parts:
            rank, token = self.parts[token][0], self.parts[token][side]
            found.append((token, rank))
        return found

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging would leave the border between two tokens alone; of equal merges the leftmost comes first."""
        return not any(
            (rank := self.merges.get((x, y))) is not None and rank < until_x and rank <= until_y
            for x, until_x in self.ends[pair[0]] for y, until_y in self.beginnings[pair[1]])

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        longest = [0] * len(data)
        for end, (token, size) in self.automaton.iter(data):
            longest[end - size + 1] = token
        longest.append(None)
        found: list[int] = []
        fits, sizes, last = self.compatible, self.lengths, len(data)
        dead, at, token = set(), 0, longest[0]
        while at < last:
            while token is not None:
                end = at + sizes[token]
                if end not in dead and (not found or fits[found[-1], token]):
                    break
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = found.pop()
                at -= sizes[token]
            else:
                found.append(token)
                at = end
                token = longest[at]
        return found

    def encode(self, text: str | None) -> np.ndarray:
        parts = self.special_in.split(text or "") if self.special_in else [text or ""]
        ids = []
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(np.int32(self.special[part]).tobytes())
            else:
                ids.extend(map(self.pieces.__getitem__, split(part)))
        return np.frombuffer(b"".join(ids), np.int32)


class OffsetTable:
    """The bytes of all tokens in one buffer, with the place of each."""

    def __init__(self, tokens: dict[int, bytes]):
        words = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(words), np.uint8)
        self.sizes = np.array([len(x) for x in words])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ids) else 0
        places = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(total)
        return self.bytes[places].tobytes().decode("utf-8", "replace")


def tokenizer(spark: SparkSession, path: str | None = None):
    """Broadcast encoder and decoder of a tokenizers JSON file; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pairs = BytePairs(file.read())
    return spark.sparkContext.broadcast(pairs), spark.sparkContext.broadcast(OffsetTable(pairs.tokens))


def tokenized(docs: DataFrame, pairs, table) -> DataFrame:
    """(doc_id, ids, decoded, exact): token ids, the text decoded from them, and whether it is the document's text.

    Results leave the task in small pieces, so that long texts need little memory.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, 1_000_000):
            ids = [pairs.value.encode(text) for text in batch["text"]]
            decoded = [table.value.decode(row) for row in ids]
            exact = [a == (b or "") for a, b in zip(decoded, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "ids": ids, "decoded": decoded, "exact": exact})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(encode, "doc_id long, ids array<int>, decoded string, exact boolean")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents table, with digests of the ids and of the text decoded from them."""
    return tokenized(documents(spark, data_dir), *tokenizer(spark)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
