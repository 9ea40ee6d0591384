"""Vector operators on small tables, against comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.llm.components import connected_components
from rentwise.llm.near_vectors import near_vectors, within_reach
from rentwise.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def rows(n: int, groups: int, spread: float) -> list:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(groups, 12))
    vectors = centres[rng.integers(0, groups, n)] + spread * rng.normal(size=(n, 12))
    made = [(i, [float(x) for x in v.astype(np.float32)], int(i % 2), "taken") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    made += [(n + i, v, 0, None) for i, v in enumerate(odd)]
    made += [(n + 10, made[0][1], None, None), (n + 11, made[0][1], 0, None), (n + 12, [2 * x for x in made[0][1]], 0, None)]
    return made


def cosines(made: list) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the vectors of twelve usable components."""
    able = [(i, v) for i, v, _, _ in made if v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([v for _, v in able], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return np.array([i for i, _ in able]), units @ units.T


@pytest.mark.parametrize("interval_rows", [4096, 20])
def test_near_vectors_match_all_pairs(spark, interval_rows):
    made = rows(400, 40, 0.12)
    labels = {i: label for i, _, label, _ in made}
    ids, cosine = cosines(made)
    near = {i: {int(j) for j, c in zip(ids, line, strict=True) if c >= 0.98 and j != i and labels[j] == labels[i] is not None} for i, line in zip(ids.tolist(), cosine, strict=True)}
    lowest = {i: i for i in labels}
    for _ in range(20):
        lowest = {i: min([k, *(lowest[j] for j in near.get(i, ()))]) for i, k in lowest.items()}
    found = near_vectors(spark.createDataFrame(made, SCHEMA), interval_rows=interval_rows).collect()
    assert len(found) == len(made) and sum(r.n_links for r in found) > 400
    for r in found:
        assert (r.n_links, r.component_id, r.kept) == (len(near.get(r.vec_id, ())), lowest[r.vec_id], lowest[r.vec_id] == r.vec_id)


def test_only_rows_with_a_partner_in_reach_are_asked_for():
    rng = np.random.default_rng(5)
    a, b = (x[np.argsort(x[:, 0])] for x in (rng.normal(size=(700, 16)), rng.normal(size=(500, 16))))
    b[:40] = a[:40] + 0.01
    b = b[np.argsort(b[:, 0])]
    for reach in (1e-9, 0.041, 2.5):
        near = np.linalg.norm(a[:, None] - b, axis=2) <= reach
        found = within_reach(a, b, reach)
        assert all(np.array_equal(f, e) for f, e in zip(found, (near.any(axis=1), near.any(axis=0)), strict=True))


def test_nearest_vectors_find_most_neighbours(spark):
    made = rows(4000, 300, 0.5)
    ids, cosine = cosines(made)
    found = {}
    for r in nearest_vectors(spark.createDataFrame(made, SCHEMA), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = []
    for i, line in zip(ids.tolist(), cosine, strict=True):
        if i % 50 == 0:
            order = [k for k in np.lexsort([ids, -line.round(12)]) if ids[k] != i][:5]
            hits += [int(ids[k]) in dict(found[i]) for k in order]
            assert all(s == pytest.approx(line[np.flatnonzero(ids == j)[0]], abs=1e-12) for j, s in found[i])
    assert np.mean(hits) >= 0.9 and {len(f) for f in found.values()} == {5}


def test_repeated_rows_of_a_neighbour_count_once(spark):
    made = [(i, [1.0, 0.1 * i], 0, None) for i in range(9)]
    made += [made[1]] * 5 + [(2, [1.0, 0.2 + 0.001 * n], 0, None) for n in range(5)]
    found = nearest_vectors(spark.createDataFrame(made, SCHEMA), F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(n, n) for n in range(1, 6)]


def test_each_length_is_searched_apart(spark):
    made = [(i, [1.0, 0.1 * i], 0, None) for i in range(6)] + [(10 + i, [1.0, 0.0, 0.1 * i], 0, None) for i in range(3)] + [(20, [1.0], 0, None)]
    found = nearest_vectors(spark.createDataFrame(made, SCHEMA), F.col("vec_id") % 10 == 0, k=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2), (10, 11), (10, 12)]


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0, None), (3, [1.0, 1.0], 0, None), (2, [2.0, 2.0], 0, None)], SCHEMA)
    found = nearest_vectors(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 2), (2, 3)]
    assert nearest_vectors(few.limit(0), F.lit(True)).count() == 0
    assert near_vectors(few.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links = spark.createDataFrame([*chain, *star, *ring, (300, 300), (None, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 0), **dict.fromkeys(range(101, 160), 100), **dict.fromkeys(range(201, 209), 200)}
