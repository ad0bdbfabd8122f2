"""From raw documents to token ids: the stages of a training corpus, each written as a table before the next begins.

Every stage takes (spark, docs, data_dir) and all documents that the one before it kept. All but the last return the
columns they were given, whatever these are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_defer.llm import contamination, languages, near_duplicates, shared_lines, tokens
from spark_defer.llm.common import documents, saved

#: How far the score of a document's likeliest language must lie above chance, as a share of the way from chance to 1.
#: With four languages, chance alone gives 0.25, and 0.35 is needed.
ABOVE_CHANCE = 2 / 15
#: A document whose own lines hold a smaller share of its characters than this is a copy of earlier ones and goes.
OWN_SHARE = 0.1
#: Documents that share so many percent of their shingles are near duplicates.
SIMILAR = 80


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and a struct of all other columns, so that no name can clash with an operator's."""
    others = [docs[name] for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if name == "text" else F.col("others").getField(name).alias(name) for name in columns])


def in_one_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognizable language; with no labels to learn from, only those without letters."""
    labelled = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
    network = languages.learn_languages(labelled.select("doc_id", "text", "lang"))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found, chance = languages.with_language(packed(docs), network), 1 / len(network.languages)
    least = chance + ABOVE_CHANCE * (1 - chance)
    known = (F.col("language.lang_pred") != languages.UNDETERMINED) & (F.col("language.score") >= least)
    return unpacked(found.where(known), docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has too, and documents of which next to nothing stays.

    The rest of a copied document, such as a line too short to count, says nothing by itself. n_chars follows the text
    that stays. Documents without a line in common with others are left alone, empty ones too.
    """
    rows = packed(docs)
    rows = shared_lines.without_shared_lines(rows, shared_lines.index_lines(rows))
    own = F.length(F.trim("lines.text")) >= OWN_SHARE * F.length("text")
    rows = rows.where((F.col("lines.n_dropped") == 0) | own).withColumn("text", F.when(F.col("text").isNotNull(), F.col("lines.text")))
    left = unpacked(rows, docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def without_repeats(docs: DataFrame) -> DataFrame:
    """Keep one of the rows that share both doc_id and text, as when a file was loaded twice."""
    key = ["doc_id", "text_hash"]
    rows = packed(docs).withColumn("text_hash", F.xxhash64("text"))
    repeated = saved(rows.where("doc_id IS NOT NULL").groupBy(*key).count().where("count > 1").select(*key), "repeated")
    if repeated.isEmpty():
        return docs
    again = rows.join(repeated, key, "left_semi").dropDuplicates(key)
    return unpacked(rows.join(repeated, key, "left_anti").unionByName(again), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document."""
    docs = without_repeats(docs)
    gone = near_duplicates.near_duplicates(docs, SIMILAR).where("NOT kept").select("doc_id").distinct()
    return docs.join(saved(gone, "duplicates"), "doc_id", "left_anti").select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth stands in benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return unpacked(contamination.with_contamination(packed(docs), benchmark).where(~contamination.contaminated()), docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    encoded = tokens.tokenized(docs, *tokens.tokenizer(spark))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("exact").alias("decodes"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_one_language),
    ("lines", own_lines),
    ("near_duplicates", one_of_each_group),
    ("contamination", free_of_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
