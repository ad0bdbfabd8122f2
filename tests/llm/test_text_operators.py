"""Each operator against a plain computation over small made-up documents, with null, empty, repeated and long texts."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spark_defer.llm import contamination, fingerprints, languages, licenses, near_duplicates, personal_data, quality
from spark_defer.llm import shared_lines, tokens, toxicity

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "one"), (905, "ü" * 50_000), (None, "no id at all")]


def words(seed, n, size=4):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=size)) for _ in range(n)]


def copies():
    """A text with chains and stars of edited copies."""
    base, draw, rows = words(1, 120), random.Random(2), []
    for i in range(60):
        own = list(base if i % 3 else words(100 + i, 120))
        for place in draw.sample(range(120), i % 7):
            own[place] = f"new{i}"
        rows.append((i, " ".join(own)))
    return rows


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_match_all_pairs(docs, percent):
    rows = copies() + ODD
    sets = {}
    for key, text in rows:
        own = (text or "").split()
        if key is not None:
            sets[key] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group = {key: key for key in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs(rows), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        key: (len(sets[key]), group[key]) for key in sets}
    assert all(r.kept == (r.doc_id == r.component_id or r.doc_id is None) for r in found) and len(found) == len(rows)
    assert len(set(group.values())) < len(group) - 8
    assert near_duplicates.near_duplicates(docs([])).count() == 0


def test_corpus_keeps_one_of_documents_that_are_four_fifths_alike(docs, spark):
    text = words(3, 100)
    # the first two share 86 of 106 shingles
    rows = [(1, " ".join(text)), (2, " ".join(text[:90] + words(4, 10))), (3, " ".join(words(5, 100)))]
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs(rows), "").collect()} == {1, 3}


def test_signature_estimates_similarity():
    a = near_duplicates.mix(np.arange(1000, dtype=np.uint64))
    same = [np.mean(near_duplicates.signature(a[i : i + 400]) == near_duplicates.signature(a[i + 40 : i + 440])) for i in range(0, 500, 20)]
    assert abs(np.mean(same) - 360 / 440) < 0.03


def test_lines_go_and_come_back(docs):
    first = [(1, "A shared line\nown line of one"), (2, " a SHARED line \nshort\nshort"), (3, "short")]
    more = [(4, "own line of one\nanother line"), (5, "a shared line")]

    def left(rows, index):
        return {r.doc_id: r.text for r in shared_lines.without_shared_lines(docs(rows), index).select("doc_id", "lines.text").collect()}

    index = shared_lines.index_lines(docs(first))
    assert left(first, index) == {1: first[0][1], 2: "short\nshort", 3: "short"}
    index = shared_lines.insert_documents(index, docs(more))
    assert left(more, index) == {4: "another line", 5: ""}
    index = shared_lines.delete_documents(index, docs([(1, None)]))
    assert left(first[1:] + more, index) == {2: first[1][1], 3: "short", 4: more[0][1], 5: ""}
    odd = left(ODD, shared_lines.index_lines(docs(ODD)))
    assert odd == {key: text or "" for key, text in ODD}
    assert left([], shared_lines.index_lines(docs([]))) == {}


def test_cuckoo_filter_forgets():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    held = shared_lines.CuckooFilter.sized(5000)
    assert held.insert(keys) and held.holds(keys).all()
    held.delete(keys[:2500])
    assert held.holds(keys[2500:]).all() and held.holds(keys[:2500]).mean() < 0.01


def test_contamination(docs, spark):
    item, short = words(5, 20), ["just", "three", "words"]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "Just, three words!"), (9, None), (9, "")], "item_id int, text string")
    rows = [(1, " ".join(words(6, 40) + item[2:17] + words(7, 9))), (2, " ".join(words(8, 30) + item[:12])), (3, "x " + " ".join(short))]
    found = contamination.with_contamination(docs(rows + ODD), items)
    got = {r.doc_id: (r.hits, r.items, r.bad) for r in found.select("doc_id", "found.*", contamination.contaminated().alias("bad")).collect()}
    assert got[1] == (list(range(40, 55)), ["7"], True) and got[2] == ([], [], False) and got[3] == ([1, 2, 3], ["8"], True)
    assert all(got[key] == ([], [], False) for key, _ in ODD)
    cut = {r.doc_id: r.text for r in contamination.without_hits(found).select("doc_id", "text").collect()}
    assert cut[3] == "x " and cut[900] is None


def test_fingerprints(docs, spark):
    rows = [(1, "The cat sat on the mat and the dog ran to a big house"), (2, "the CAT sat, on the mat; and the dog ran to a big house"), (3, "ship")]
    prints = docs(rows + ODD).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("fingerprint"))
    got = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert got[1] == got[2] and len(got[1]) == 7 + 12 and got[900] == got[901] == got[902] == [] and got[903] == got[904] != got[3]
    near = fingerprints.matches(prints.where("doc_id = 1"), prints).collect()
    assert [(r.doc_id, r.likeness) for r in sorted(near)] == [(1, 1.0), (2, 1.0)]


def test_fingerprints_of_texts_with_and_without_common_words_compare(docs):
    prints = docs([(1, "alpha beta gamma delta the red fox"), (2, "alpha beta gamma delta ship")]).select(
        fingerprints.fingerprint(F.col("text")).alias("own")).collect()
    assert len(set(prints[0].own) & set(prints[1].own)) == 4


def test_tokens_match_the_public_library(docs, spark):
    tokenizers = pytest.importorskip("tokenizers")
    pairs, table = tokens.tokenizer(spark)
    own = tokenizers.Tokenizer.from_str(pairs.value.spec)
    texts = ["It's 12 o'clock<|endoftext|>  now\n\n", "aaaaaaaaa  bb", "日本語 😀 ümlaut x", "====", None, "", "z" * 3000]
    rows = tokens.tokenized(docs(list(enumerate(texts))), pairs, table)
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == own.encode(text, add_special_tokens=False).ids and row.decoded == text and row.exact


def test_language_on_held_out_words(docs):
    draw = random.Random(4)
    kinds = {"xx": "aeioulmn", "yy": "krtzxghb"}
    rows = [(i, " ".join("".join(draw.choices(kinds[lang], k=6)) for _ in range(30)), lang) for i in range(80) for lang in [["xx", "yy"][i % 2]]]
    network = languages.learn_languages(docs(rows[:60]).select("doc_id", "text", "lang"))
    found = languages.with_language(docs(rows[60:]), network).select("doc_id", "language.*").collect()
    assert all(r.lang_pred == rows[r.doc_id][2] and r.score > 0.5 for r in found)
    odd = {r.doc_id: r.lang_pred for r in languages.with_language(docs(ODD), network).select("doc_id", "language.*").collect()}
    assert odd[900] == odd[901] == odd[902] == "und" != odd[903]
    assert languages.learn_languages(docs([]).select("doc_id", "text", "lang")) is None


def test_quality_and_toxicity_on_held_out_documents(docs, spark):
    rows = [(i, " ".join(words(i, 30) + (["BUY!!", "vile"] if i % 4 == 0 else []))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(150)], "doc_id long, quality int, toxic int")
    good = quality.with_quality(docs(rows[150:] + ODD), quality.learn_quality(docs(rows), labels)).select("doc_id", "quality_score").collect()
    assert all((r.quality_score > 0.5) == (r.doc_id % 4 != 0) for r in good if r.doc_id is not None and r.doc_id < 900)
    restorer = toxicity.Restorer(toxicity.letter_model(docs(rows)))
    regression = toxicity.learn_toxicity(docs(rows), labels, restorer)
    hidden = [(key, (text or "").replace("vile", ["vile", "v1le", "v i l e", "viiiile"][i % 4])) for i, (key, text) in enumerate(rows[150::2])]
    found = toxicity.with_toxicity(docs(hidden + ODD), restorer, regression).select("doc_id", "toxicity.score").collect()
    assert all((r.score > 0.5) == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None and r.doc_id < 900)
    assert quality.learn_quality(docs([]), labels) is None


def test_disguised_words_part_from_their_neighbours(docs):
    plain = "you are a moron and an idiot or a dumb ass they said it was a bad day"
    restorer = toxicity.Restorer(toxicity.letter_model(docs([(i, plain) for i in range(50)] + ODD)))
    disguised = {  # made up
        "you are a m o r o n": "you are a moron", "a m o r o n i d i o t said": "a moron idiot said", "it was b a d": "it was bad",
        "b a d day": "bad day", "an idi07 or dum8 a$$": "an idiot or dumb ass", "an 1d1ot!": "an idiot!", "said 1 2 3 4": "said 1 2 3 4"}
    assert {text: restorer.restore(text) for text in disguised} == disguised


def test_personal_data(docs):
    text = "mail a.b@c.example.org or +1 (310) 555-4510, 10.0.0.1, 4111 1111 1111 1111, password=b7db7aa4a5fcc78305ab"  # made up
    found = personal_data.with_personal_data(docs([(1, text)] + ODD), personal_data.Finder())
    got = {r.doc_id: ([s.kind for s in r.strict], [s.kind for s in r.spans]) for r in found.select("doc_id", "personal.*").collect()}
    assert got[1] == (["email", "ip", "card", "phone"], ["email", "ip", "card", "phone", "secret"])
    assert all(got[key] == ([], []) for key, _ in ODD)
    assert personal_data.redacted(found).where("doc_id = 1").first().text.startswith("mail [email] or [phone], [ip], [card]")


def test_licenses(docs):
    notice = "Permission is hereby granted, free of charge, to any one person obtaining a copy of this software and associated documentation"
    rows = [(1, "x MIT License. the mit-license"), (2, notice + " files (the software), to deal in the software without restriction"), (3, "mit the license")]
    got = {r.doc_id: (r.n_base, r.first_base, r.last_base, r.labels) for r in licenses.license_labels(docs(rows + ODD)).collect()}
    assert got == {1: (2, 1, 4, "mit"), 2: (0, None, None, "mit")}
