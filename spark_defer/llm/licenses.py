"""License texts in documents, found by voting along diagonals.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased. All pairs of
neighbouring words of a document are joined with the pairs of the templates. Each match votes for a diagonal: the
document's position less the template's. Votes are counted for each document, template and diagonal.

A short template must match whole, on one diagonal. A longer one, such as a passage of a license, needs ``SHARE`` of its
pairs. Words added or left out spread these over diagonals, so diagonals near each other are taken together where they have
enough votes, and then verified: only different pairs of the template that follow each other in its order count. Each
template has a label, and the short ones that only name a license also count as base phrases.

Null and empty texts have no words and no spans; a row with a null doc_id gets none either. Rows that share a doc_id
share their spans. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_defer.llm.common import alnum_words, documents, hash_words, run_hashes, saved, slices, word_hashes

#: Names of licenses and their labels; all words must stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further names and characteristic sentences of public licenses.
PASSAGES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement": "mit",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all "
    "implied warranties of merchantability and fitness": "isc",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an "
    "as is basis without warranties or conditions of any kind either express or implied": "apache",
    "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright "
    "license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work "
    "and such derivative works in source or object form": "apache",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
    "warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details": "gpl",
    "you may convey verbatim copies of the program s source code as you receive it in any medium provided that you "
    "conspicuously and appropriately publish on each copy an appropriate copyright notice": "gpl",
    "covered software is provided under this license on an as is basis without warranty of any kind either expressed implied "
    "or statutory": "mpl",
    "except as expressly set forth in this agreement the program is provided on an as is basis without warranties or "
    "conditions of any kind either express or implied": "epl",
}
#: Templates of up to so many words must match whole.
WHOLE = 6
SHARE = 0.7
#: So many words may be added or left out for each pair of a template that is missing.
DRIFT = 3
#: The most that diagonals of one span lie apart, in thousandths of the template's pairs.
SPREAD = round(1000 * DRIFT * (1 - SHARE))


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = word_hashes()
    for batch in slices(batches, 2_000_000):
        found = [run_hashes(hash_words(alnum_words(text), hashes), 2).view(np.int64) for text in batch["text"]]
        sizes = [len(x) for x in found]
        at = np.concatenate([np.arange(n) for n in sizes])
        yield pd.DataFrame({"pair": np.concatenate(found), "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes), "at": at})


def templates(spark: SparkSession) -> DataFrame:
    """The word pairs of all templates: pair, template, label, base, pairs (in the template), at."""
    hashes, rows = word_hashes(), []
    for number, (text, label) in enumerate([*PHRASES.items(), *PASSAGES.items()]):
        found = run_hashes(hash_words(alnum_words(text), hashes), 2).view(np.int64).tolist()
        rows += [(pair, number, label, number < len(PHRASES), len(found), at) for at, pair in enumerate(found)]
    return spark.createDataFrame(rows, "pair long, template int, label string, base boolean, pairs int, start int")


def in_order(starts: list[int], diagonals: list[int]) -> tuple[int, int, int]:
    """How many of the matches follow each other in template and document alike, at most; the first and last position."""
    ends: list[tuple[int, int]] = []  # for each length, the least position at which such a row ends, and where it began
    # of the matches of one template position at most one counts, so the later ones in the document come first
    for start, at in sorted(((s, s + d) for s, d in zip(starts, diagonals)), key=lambda x: (x[0], -x[1])):
        place = bisect_left(ends, (at,))
        ends[place : place + 1] = [(at, ends[place - 1][1] if place else at)]
    return len(ends), ends[-1][1], ends[-1][0]


def verified(starts: pd.Series, diagonals: pd.Series) -> pd.DataFrame:
    rows = [in_order(np.concatenate(list(own)).tolist(), np.repeat(places, [len(x) for x in own]).tolist())
            for own, places in zip(starts, diagonals)]
    return pd.DataFrame(rows, columns=["votes", "first", "last"])


def license_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, template, label, base, first_word, last_word, share) for each place where a template stands."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pairs = texts.where("doc_id IS NOT NULL").mapInPandas(_pairs, "pair long, doc_id long, at long")
    # the templates are a fixed list of a few hundred pairs
    votes = pairs.join(F.broadcast(templates(docs.sparkSession)), "pair").withColumn("diagonal", F.col("at") - F.col("start"))
    place = ["doc_id", "template", "label", "base", "pairs"]
    votes = saved(votes.groupBy(*place, "diagonal").agg(
        F.collect_set("start").alias("starts"), F.min("at").alias("first"), F.max("at").alias("last")), "license-votes")
    votes = votes.withColumn("votes", F.size("starts"))

    short, enough = F.col("pairs") < WHOLE, F.col("votes") >= SHARE * F.col("pairs")
    whole = votes.where(short & (F.col("votes") == F.col("pairs"))).drop("starts", "diagonal")
    longer = votes.where(~short).withColumn("scaled", F.floor(1000 * F.col("diagonal") / F.col("pairs")).cast("long"))
    order = Window.partitionBy("doc_id", "template").orderBy("scaled")
    near = F.sum("votes").over(order.rangeBetween(-SPREAD, SPREAD))
    longer = longer.withColumn("near", near).where(F.col("near") >= SHARE * F.col("pairs"))
    after = order.rangeBetween(0, SPREAD)
    longer = longer.select(*place, F.collect_list("starts").over(after).alias("starts"), F.collect_list("diagonal").over(after).alias("diagonals"))
    longer = longer.where(F.size(F.array_distinct(F.flatten("starts"))) >= SHARE * F.col("pairs"))
    verify = F.pandas_udf(verified, "votes int, first long, last long")
    found = longer.select(*place, verify("starts", "diagonals").alias("found")).select(*place, "found.*").where(enough)

    # a passage is found from several diagonals; of spans that overlap, the one with most votes stays
    order = Window.partitionBy("doc_id", "template").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("span", F.sum(F.coalesce(F.col("first") > before, F.lit(True)).cast("int")).over(order))
    best = F.max(F.struct("votes", (F.col("first") - F.col("last")).alias("short"), "first", "last")).alias("best")
    spans = found.groupBy(*place, "span").agg(best).select(*place, "best.votes", "best.first", "best.last")
    return whole.unionByName(spans).select(
        "doc_id", "template", "label", "base", F.col("first").alias("first_word"), (F.col("last") + 1).alias("last_word"),
        F.least(F.lit(1.0), F.col("votes") / F.col("pairs")).alias("share"))


def license_labels(docs: DataFrame) -> DataFrame:
    """One row for each doc_id with spans: how many base phrases, their first and last start, labels, and the best share."""
    base = F.when(F.col("base"), F.col("first_word"))
    return license_spans(docs).groupBy("doc_id").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_base"), F.max(base).alias("last_base"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))


def corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names or quotes, and where."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    sizes = F.pandas_udf(lambda texts: texts.map(lambda text: len(alnum_words(text))).astype("int64"), "long")
    found = saved(license_labels(docs), "licenses")
    return docs.select("doc_id", sizes("text").alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), F.col("first_base").alias("first_word"),
        F.col("last_base").alias("last_word"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
