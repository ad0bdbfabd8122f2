"""Document fingerprints from the words that follow common words.

Every common word is a spot. Its signature is the word itself and the two next words that are not common. Each distinct
word is a signature too, so that texts with few common words or none can be compared with all others. The distinct
signatures of a text, as 32-bit hashes in ascending order, are its fingerprint. Headlines, menus and tables have few
common words and so weigh less than running text. A text without words has an empty fingerprint. Texts are compared by the Jaccard similarity of their fingerprints, and two empty
ones are equal.

Everything here is made of column expressions and joins. Null texts count as empty, and an empty table gives an empty
result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most common words of English, German, French and Spanish.
COMMON = (
    "a an and are as at be by for from has he in is it not of on or that the this to was were which with "
    "als auch auf aus das dem den der des die ein eine im ist mit nicht sich und von zu für "
    "au ce dans du elle en est et il la le les ne par pas pour que qui sur un une "
    "al como con de del el es esta las lo los no para por se su una y"
).split()
ANY = "(?:" + "|".join(dict.fromkeys(COMMON)) + ")"
#: After a space: a common word and two others, with any common words between them.
SPOT = f" (?=({ANY} (?:{ANY} )*+[^ ]++ (?:{ANY} )*+[^ ]++) )"


def fingerprint(text: Column) -> Column:
    """The ascending distinct signatures of a text."""
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    spots = F.regexp_extract_all(plain, F.lit(SPOT), F.lit(1))
    chains = F.transform(spots, lambda spot: F.hash(F.regexp_replace(spot, f"(?<= ){ANY} ", "")))
    words = F.transform(F.array_remove(F.array_distinct(F.split(plain, " ")), ""), lambda word: F.hash(word))
    return F.array_sort(F.array_union(chains, words))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints."""
    both = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - both
    return F.when(either > 0, both / either).otherwise(F.lit(1.0))


def as_text(fingerprints: Column) -> Column:
    return F.array_join(fingerprints, " ")


def matches(queries: DataFrame, corpus: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(query_id, doc_id, likeness) of all corpus documents that are at least ``threshold`` like one of the queries.

    Both inputs have doc_id and fingerprint. Sets are partitioned by length on a scale on which similar sets lie in the
    same or in neighbouring classes. Within a class, similar sets share one of their first signatures, so only those
    are joined, and pairs whose lengths alone rule out the threshold are left out before sets are compared.
    Rows with a null doc_id or an empty fingerprint match nothing. ``queries`` is meant to be much smaller than
    ``corpus``; each query meets every document that it may be like.
    """

    def spread(rows: DataFrame, name: str, reach: int) -> DataFrame:
        items, size = F.col("fingerprint"), F.size("fingerprint")
        length = F.floor(F.log(size) / -math.log(threshold)).cast("int")
        first = size - F.ceil(F.lit(threshold) * size - 1e-9).cast("int") + 1
        rows = rows.where((size > 0) & F.col("doc_id").isNotNull()).select(
            F.col("doc_id").alias(name), items.alias(f"{name}_set"), length.alias("length"),
            F.slice(items, F.lit(1), first).alias("heads"))
        classes = F.array(*[F.col("length") + i for i in range(-reach, reach + 1)])
        return rows.withColumn("length", F.explode(classes)).withColumn("head", F.explode("heads")).drop("heads")

    a, b = F.col("query_id_set"), F.col("doc_id_set")
    fits = F.least(F.size(a), F.size(b)) >= threshold * F.greatest(F.size(a), F.size(b)) - 1e-9
    pairs = spread(queries, "query_id", 1).join(spread(corpus, "doc_id", 0), ["length", "head"]).where(fits)
    found = pairs.select("query_id", "doc_id", likeness(a, b).alias("likeness"))
    return found.where(F.col("likeness") >= threshold - 1e-9).distinct()
