"""The language stage of the corpus, with no labels and with labels of one or two languages."""

import random

import corpus_pipeline


def kept(spark, docs):
    return {row.doc_id for row in corpus_pipeline.in_one_language(spark, docs, "").collect()}


def test_documents_with_letters_stay_without_labels(spark, docs):
    assert kept(spark, docs([(1, "some words"), (2, "été"), (3, "12 + 3"), (4, ""), (5, None)])) == {1, 2}


def test_least_score_follows_the_number_of_languages(spark, docs):
    draw = random.Random(4)

    def text(letters):
        return " ".join("".join(draw.choices(letters, k=6)) for _ in range(30))

    own = [(i, text(["aeioulmn", "krtzxghb"][i % 2]), ["xx", "yy"][i % 2]) for i in range(60)]
    both = " ".join(word for pair in zip(own[0][1].split(), own[1][1].split()) for word in pair)
    assert kept(spark, docs(own[::2])) == {row[0] for row in own[::2]}
    assert kept(spark, docs([*own, (99, both)])) == {row[0] for row in own}
