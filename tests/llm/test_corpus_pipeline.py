"""All stages of the corpus pipeline in a row, over small made-up tables."""

import random

import corpus_pipeline

TOPICS = {"en": "the house by the river was sold to people who came from another town and wanted a garden",
          "de": "das haus am fluss wurde an leute verkauft die aus einer anderen stadt kamen und einen garten wollten"}


def text(seed, lang, lines=12):
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choices(TOPICS[lang].split(), k=14)) + f" {seed}" for _ in range(lines))


def edited(original, place):
    lines = original.split("\n")
    return "\n".join([*lines[:place], lines[place].replace(" the ", " a ").replace(" das ", " ein ") + " x", *lines[place + 1 :]])


def test_one_whole_document_of_each_group_of_copies_stays(spark, tmp_path):
    originals = {i: text(i, "en" if i % 2 else "de") for i in range(1, 61)}
    exact = {100 + i: originals[i] for i in range(1, 11)}
    near = {200 + i: edited(originals[i], 3) for i in range(1, 11)}
    respaced = {300 + i: " ".join(originals[i].split()) for i in range(1, 6)}  # no line in common with its original
    passage = "seven green boats crossed a frozen lake while nobody on shore was watching them go"
    rows = [(i, t, "en" if i % 2 else "de", "web", len(t)) for i, t in (originals | exact | near | respaced).items()]
    rows += [(401, passage, "en", "web", len(passage)), (402, "", None, "web", 0), (403, None, None, "web", None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in found} == set(originals)
    assert all(row.decodes and row.n_tokens > 100 for row in found)


def test_a_document_with_lines_of_its_own_stays(spark, docs):
    shared = "a line that stands in both documents"
    rows = [(1, f"{shared}\nfirst"), (2, f"{shared}\nsecond text of some length"), (3, f"{shared}\n."), (4, None), (5, "")]
    table = docs(rows)
    left = {row.doc_id: row.text for row in corpus_pipeline.own_lines(spark, table, "").collect()}
    assert left == {1: rows[0][1], 2: "second text of some length", 4: None, 5: ""}
