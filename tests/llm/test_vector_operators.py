"""The vector operators against plain computations over small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from spark_defer.llm import clusters, neighbours, vector_codes

COLUMNS = "vec_id long, embedding array<double>, label int, point string, rows int, score int"
NUMBERS = np.random.default_rng(5)


@pytest.fixture
def vectors(spark):
    """Embeddings from (vec_id, vector) or (vec_id, vector, label) rows, with columns whose names the operators use too."""

    def make(rows):
        rows = [(*(list(row) + [None])[:3], "x", 1, 2) for row in rows]
        return spark.createDataFrame([(i, None if v is None else list(map(lambda x: x if x is None else float(x), v)), *rest)
                                      for i, v, *rest in rows], COLUMNS).repartition(3)

    return make


def plain_clusters(rows, count, rounds, steps, seed):
    points = [(i, [math.floor(steps * x) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in first[:count]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(nearest(p)[1], []).append(p)
        centroids = [[sum(x) // len(x) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    return {i: nearest(p)[::-1] for i, p in points}, centroids


@pytest.mark.parametrize("spread", [1.0, 0.002])
def test_clusters_match_a_plain_computation(vectors, spread):
    rows = [(i, v) for i, v in enumerate(NUMBERS.normal(0, spread, (300, 6)).tolist())]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    odd = [(2000, None), (2001, [1.0] * 5), (2002, [None] + [1.0] * 5), (2003, [math.nan] * 6), (2004, [math.inf] * 6), (2005, [])]
    wanted, centroids = plain_clusters(rows, 7, 4, 1024, 3)
    found = clusters.clustered(vectors(rows + odd + [(2006, [1e30] * 6)]), 7, 4, 6).collect()
    beyond = [r for r in found if r.vec_id == 2006]
    assert [(r.cluster, r.distance) for r in beyond] == [(None, None)]
    found = [r for r in found if r.vec_id != 2006]
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == wanted and len(found) == len(rows)
    assert {r.inertia for r in found} == {sum(d for _, d in wanted.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for k, d in wanted.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors_give_few_or_no_clusters(vectors):
    assert clusters.clustered(vectors([]), size=2).count() == 0
    found = clusters.clustered(vectors([(1, [0, 1]), (2, [5, 5])]), size=2).collect()
    assert len({r.cluster for r in found}) == 2 and {r.distance for r in found} == {0}


def plain_codes(rows, parts, entries, rounds, steps):
    points = {i: [math.floor(steps * x) for x in v] for i, v, _ in rows}
    width = len(next(iter(points.values()))) // parts
    cut = {i: [p[k * width : (k + 1) * width] for k in range(parts)] for i, p in points.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]

    def nearest(k, p):
        return min((sum((a - b) ** 2 for a, b in zip(p, e)), n) for n, e in enumerate(books[k]))

    for _ in range(rounds):
        for k in range(parts):
            groups = {}
            for p in cut.values():
                groups.setdefault(nearest(k, p[k])[1], []).append(p[k])
            books[k] = [[sum(x) // len(x) for x in zip(*groups[n])] if n in groups else e for n, e in enumerate(books[k])]
    found = {i: [nearest(k, p[k]) for k in range(parts)] for i, p in cut.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    codes = {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}
    return codes, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("kind", ["spread", "grouped", "tied"])
def test_codes_match_a_plain_computation(vectors, kind):
    v = NUMBERS.normal(0, 1, (400, 8))
    if kind == "grouped":
        v = v[:12].repeat(34, axis=0)[:400] + NUMBERS.normal(0, 0.01, (400, 8))
    elif kind == "tied":
        v = np.round(v) / 4
    rows = [(i, x, [None, 1, 2, 3][i % 4 if i % 3 else 1]) for i, x in enumerate(v.tolist())]
    odd = [(900, None), (901, [None] * 8), (902, [math.inf] * 8), (903, [])]
    other = [(904, [1.0] * 7, 1), (905, [1.0] * 12, 2), (906, [1e30] * 8, 5)]
    wanted, digest = plain_codes(rows, 4, 16, 2, 256)
    found = vector_codes.coded(vectors(rows + odd + other), 4, 16, 2).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == wanted | {i: (None, None) for i, *_ in other}
    assert len(found) == len(rows) + len(other) and {r.codebooks_sha256 for r in found} == {digest}
    labels = {i: label for i, _, label in rows + other}
    for r in found:
        own = [wanted[i][1] for i, label in labels.items() if label == labels[r.vec_id] and i in wanted]
        assert r.label_error == (sum(own) if own else None)


def test_few_or_no_vectors_can_be_coded(vectors):
    assert vector_codes.coded(vectors([])).count() == 0
    found = vector_codes.coded(vectors([(7, [0.5] * 16), (7, [0.5] * 16), (None, [1.0] * 16)])).collect()
    assert sorted(str(r.vec_id) for r in found) == ["7", "7", "None"] and {r.error for r in found} == {0}


def plain_neighbours(rows, queries, k):
    found = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("kind", ["spread", "tied", "copies"])
def test_exact_search_matches_all_pairs(vectors, kind):
    v = NUMBERS.normal(0, 1, (700, 5))
    if kind == "tied":
        v = np.round(v) + [1, 0, 0, 0, 8]
    elif kind == "copies":
        v[50:400] = v[3]
    rows = list(enumerate(v.tolist())) + [(900 + i, [1.0, i]) for i in range(4)]
    odd = [(800, None), (801, [0.0] * 5), (802, [math.nan] * 5), (803, [None] * 5), (804, []), (None, [1.0] * 5)]
    table = vectors(rows + odd)
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 7, 1.0).collect()
    wanted = plain_neighbours(rows, [r for r in rows if r[0] % 20 == 0], 7)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert found.keys() == {(q, rank) for q, rank, *_ in wanted}
    for q, rank, i, score in wanted:
        assert found[q, rank][0] == i and found[q, rank][1] == pytest.approx(score, abs=1e-12)


def test_search_in_leaves_keeps_its_bounds():
    """Every vector is at least as far from a query as the bound of its leaf."""
    rows, queries = NUMBERS.normal(0, 1, (3000, 3)) * NUMBERS.uniform(0.1, 3, (3000, 1)), NUMBERS.normal(0, 1, (40, 3))
    order, nodes = neighbours.vantage_tree(rows)
    place, longest = np.argsort(order), float(np.linalg.norm(rows, axis=1).max())
    nodes = np.array([(place[v], *rest) for v, *rest in nodes])
    rows = rows[order]
    leaves, bounds = neighbours.leaf_bounds(queries, rows, nodes, longest)
    assert sorted(x for a, b in leaves for x in range(a, b)) == list(range(3000)) and (bounds > 0).any()
    away = np.sqrt(np.maximum((queries**2).sum(axis=1)[:, None] + longest**2 - 2 * queries @ rows.T, 0))
    for (a, b), bound in zip(leaves, bounds.T):
        assert (away[:, a:b] >= bound[:, None] - 1e-9).all()


def test_relaxed_search_finds_most_neighbours(vectors):
    rows = list(enumerate((NUMBERS.normal(0, 1, (30, 16)).repeat(60, axis=0) + NUMBERS.normal(0, 0.3, (1800, 16))).tolist()))
    table = vectors(rows)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).collect()}
    wanted = {(q, i) for q, _, i, _ in plain_neighbours(rows, [r for r in rows if r[0] % 20 == 0], 10)}
    assert len(found & wanted) >= 0.9 * len(wanted)
    assert neighbours.nearest(vectors([]), vectors([])).count() == 0
