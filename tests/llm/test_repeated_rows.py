"""Rows of one document that were loaded twice."""

import corpus_pipeline


def test_one_row_of_each_document_stays(docs):
    rows = [(1, "a b"), (1, "a b"), (1, "other"), (2, "a b"), (3, None), (3, None), (None, "x"), (None, "x")]
    table = docs(rows)
    left = corpus_pipeline.without_repeats(table)
    assert left.columns == table.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in left.collect()))) == sorted(map(str, [*rows[1:5], *rows[6:]]))
    assert corpus_pipeline.without_repeats(docs(rows[2:5])).count() == 3
