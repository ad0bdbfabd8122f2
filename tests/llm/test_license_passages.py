"""Passages of licenses are found by their different words in order, not by repetition."""

from spark_defer.llm import licenses

WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")


def test_license_passages(docs):
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    opening += " provided that the following new conditions are met"
    rows = [(1, "source code " * 10), (2, "of the " * 14), (3, "x " + WARRANTY), (4, f"{opening}: {opening}"),
            (5, " ".join(reversed(WARRANTY.split()))), (6, "of the license " * 500 + WARRANTY)]
    found = {}
    for row in licenses.license_spans(docs(rows)).collect():
        found.setdefault(row.doc_id, []).append((row.label, row.first_word, row.last_word))
    n, size, start = len(opening.split()), len(WARRANTY.split()), 1500
    assert {key: sorted(own) for key, own in found.items()} == {
        3: [("mit", 1, size)], 4: [("bsd", 0, n - 1), ("bsd", n, 2 * n - 1)], 6: [("mit", start, start + size - 1)]}
