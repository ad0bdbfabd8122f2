"""Near-duplicate documents by SuperMinHash, banding, verification and grouping.

Two documents are linked when 100 * |A & B| >= percent * |A | B| for their sets of distinct five-word shingles; percent is
85 unless the caller asks for another of ``BANDS``. Words stand
between ASCII white space, with A-Z lower-cased. A document of fewer words has its whole word sequence as its only
shingle; one without words (or with null text) has none and is linked with nothing.

1. One pass makes a SuperMinHash signature for each document. Every shingle visits the slots in its own order of
   ranks; a slot keeps the smallest value of the first rank that reaches it, so a document of many shingles is done
   after a rank or two. Bands of the signature give buckets of candidates.
2. Documents with equal shingle sets form one class, represented by its smallest doc_id.
3. In each bucket, members are compared on full sets with one pivot, the member that shares most buckets with others.
   This joins dense groups without listing their pairs.
4. What is left are pairs of different components within one bucket. They are found exactly with a prefix filter:
   linked sets share one of their rarest shingles, at positions that still allow the needed overlap. No bucket or
   candidate list is capped.
5. Links are grouped by union-find within partitions and star contraction between them.

Missed links can only come from banding: at the threshold, 25 bands of 5 slots for 85 percent, or 31 bands of 4 slots for
80, miss fewer than one link in a million.
An empty table gives an empty result. Rows that share a doc_id stay separate rows and all get the smallest component
that any of their texts belongs to; rows with a null doc_id are kept and never linked. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm.common import documents, hash_words, mix, run_hashes, saved, slices, space_words, word_hashes

SHINGLE = 5
SLOTS = 127  # a prime, so that every stride visits all slots
#: For each threshold in percent, the number of bands and the slots in each.
BANDS = {85: (25, 5), 80: (31, 4)}
#: Counters of the table that ranks shingles by rarity; its size does not grow with the data.
RARITY = 1 << 20


def shingles(text: str | None, hashes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = hash_words(space_words(text), hashes)
    return np.unique(run_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def signature(elements: np.ndarray) -> np.ndarray:
    """SuperMinHash of a set that is not empty: equal slots estimate the Jaccard similarity."""
    slot = (elements % np.uint64(SLOTS)).astype(np.int64)
    stride = ((elements >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    top = np.iinfo(np.uint64).max
    result, value = np.full(SLOTS, top), elements
    for _ in range(SLOTS):
        value = mix(value + np.uint64(0x9E3779B97F4A7C15))
        reached = np.full(SLOTS, top)
        np.minimum.at(reached, slot, value)
        result = np.where(result == top, reached, result)
        if result.max() < top:
            break
        slot = (slot + stride) % SLOTS
    return result


def buckets(sketch: np.ndarray, percent: int) -> np.ndarray:
    """One key for each band of a signature."""
    number, slots = BANDS[percent]
    bands = sketch[: number * slots].reshape(number, slots)
    key = np.arange(number, dtype=np.uint64)
    for column in bands.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _sketch(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = word_hashes()
        for batch in slices(batches):
            rows = []
            for text in batch["text"]:
                found = shingles(text, hashes)
                keys = buckets(signature(found), percent) if len(found) else None
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), keys))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "buckets"]).assign(doc_id=batch["doc_id"].to_numpy())

    return run


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = word_hashes()
    for batch in slices(batches, 2_000_000):
        found = [shingles(text, hashes).view(np.int64) for text in batch["text"]]
        yield pd.DataFrame({"id": batch["doc_id"].to_numpy(), "items": found})


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose full sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("items").alias("items_a"))
    b = sets.select(F.col("id").alias("b"), F.col("items").alias("items_b"))
    both = F.size(F.array_intersect("items_a", "items_b"))
    either = F.size("items_a") + F.size("items_b") - both
    return pairs.join(a, "a").join(b, "b").where(100 * both >= percent * either).select("a", "b")


def _local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of each batch: a link from every node to its root."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            parent.setdefault(x, x)
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        links = [(x, root(x)) for x in list(parent)]
        yield pd.DataFrame([x for x in links if x[0] != x[1]], columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is the smallest id reachable."""
    edges = saved(links.mapInPandas(_local_roots, "a long, b long").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(edges.where("u != v").distinct(), "links")
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        small = edges.join(least, "u").select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
        edges = saved(small.where("a != b").distinct(), "links")
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = total


def _rarity(sets: DataFrame) -> np.ndarray:
    """How many shingles fall in each counter. Spark adds them up before they are shuffled; the driver gets the table."""
    counter = F.col("item").bitwiseAND(RARITY - 1).cast("int").alias("counter")
    sums = sets.select(F.explode("items").alias("item")).groupBy(counter).count().toArrow()
    counts = np.zeros(RARITY, np.int64)
    counts[sums["counter"].to_numpy()] = sums["count"].to_numpy()
    return counts


def _prefixes(rarity, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = rarity.value
        for batch in batches:
            found = []
            for items in batch["items"]:
                keep = len(items) - -(-percent * len(items) // 100) + 1
                found.append(items[np.lexsort((items, counts[items & (RARITY - 1)]))[:keep]])
            if found:
                taken = [len(x) for x in found]
                columns = {"id": batch["id"], "component": batch["component"], "n": batch["items"].str.len()}
                rows = {name: np.repeat(column.to_numpy(), taken) for name, column in columns.items()}
                at = np.concatenate([np.arange(n) for n in taken])
                yield pd.DataFrame({"item": np.concatenate(found), **rows, "at": at})

    return run


def _other_pairs(open_sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may still be linked, by the rarest shingles of each set."""
    spark = open_sets.sparkSession
    counts = _rarity(open_sets)
    schema = "item long, id long, component long, n int, at int"
    rows = saved(open_sets.mapInPandas(_prefixes(spark.sparkContext.broadcast(counts), percent), schema), "prefixes")
    # every pair of two components has a member outside the item's most frequent one
    sizes = rows.groupBy("item", "component").agg(F.count("*").alias("members"))
    main = sizes.groupBy("item").agg(F.max_by("component", "members").alias("main"), F.count("*").alias("parts"))
    main = saved(main.where("parts > 1").drop("parts"), "items")
    rows = saved(rows.join(main, "item"), "prefixes")
    x, y = rows.where("component != main").alias("x"), rows.alias("y")
    needed = F.ceil(F.lit(percent) * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    reachable = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    pairs = x.join(y, (F.col("x.item") == F.col("y.item")) & (F.col("x.component") != F.col("y.component"))
                   & (reachable >= needed))
    return pairs.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = saved(
        docs.mapInPandas(_sketch(percent), "n_shingles long, set_key binary, buckets array<long>, doc_id long"), "sketches"
    )
    some = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(some.groupBy("set_key").agg(F.min("doc_id").alias("id")), "classes")
    heads = some.join(classes.select("id", "set_key"), "set_key").where("doc_id = id").dropDuplicates(["set_key"])
    banded = saved(heads.select("id", F.explode("buckets").alias("bucket")), "buckets")
    shared = saved(banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "shared")
    members = saved(banded.join(shared, "bucket").distinct(), "members")

    central = saved(members.groupBy("id").agg(F.sum("members").alias("weight")), "weights")
    pivots = members.join(central, "id").groupBy("bucket").agg(F.max(F.struct("weight", -F.col("id"))).alias("top"))
    pivots = saved(pivots.select("bucket", (-F.col("top").getField("col2")).alias("b")), "pivots")
    pairs = members.select("bucket", F.col("id").alias("a")).join(pivots, "bucket").where("a != b")
    sets = docs.join(central, docs["doc_id"] == central["id"], "left_semi")
    sets = saved(sets.mapInPandas(_sets, "id long, items array<long>"), "sets")
    links = saved(_linked(pairs.select("a", "b").distinct(), sets, percent), "links")
    grouped = components(links)

    labelled = members.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    labelled = saved(labelled, "labelled")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = saved(mixed.where("low != high").select("bucket"), "mixed")
    unsettled = saved(labelled.join(mixed, "bucket").select("id", "component").distinct(), "unsettled")
    rest = saved(_linked(_other_pairs(sets.join(unsettled, "id"), percent), sets, percent), "links")
    if not rest.isEmpty():
        grouped = components(links.union(rest))

    # a doc_id with several texts joins the classes of all of them
    found = some.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "id")
    found = found.join(grouped, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component"))
    found = saved(found.groupBy("doc_id").agg(F.min("component").alias("component_id")), "components")
    result = sketched.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: one document of each group is kept."""
    return near_duplicates(documents(spark, data_dir))
