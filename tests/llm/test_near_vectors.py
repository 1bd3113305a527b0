"""Near vectors against brute force. Vectors are made up for the tests."""

import math

import numpy as np

from vitals.llm import near_vectors as nv


def brute(rows):
    """Links by the cosine of every pair with the same label; components by merging."""
    good = lambda v, label: label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if good(v, label) else None for _, v, label in rows]
    links, root = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(unit):
        for j in range(i):
            b = unit[j]
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    first = {}
    for (vec_id, _, _), r in zip(rows, root):
        first[r] = min(first.get(r, vec_id), vec_id)
    return {(vec_id, n, first[r], vec_id == first[r]) for (vec_id, _, _), n, r in zip(rows, links, root)}


def table(seed, size=64):
    """Lone vectors, pairs, chains, copies and one large group; ids in no order."""
    r, rows = np.random.default_rng(seed), []
    for group in [1] * 200 + [2] * 60 + [5] * 20 + [150]:
        center, label = r.normal(size=size), int(r.integers(0, 3))
        for _ in range(group):
            rows.append([*(center + r.normal(size=size) * r.choice([0.0, 0.1, 0.2]))])
            rows[-1] = np.array(rows[-1], np.float32).tolist(), label
    return [(int(i), *row) for i, row in zip(r.permutation(len(rows)), rows)]


SCHEMA = "vec_id long, embedding array<float>, label int"


def test_groups_against_brute_force(spark, monkeypatch):
    for seed, block in ((1, 2048), (2, 50)):
        monkeypatch.setattr(nv, "BLOCK", block)
        rows = table(seed)
        want = brute(rows)
        got = {tuple(r) for r in nv.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
        links = sum(n for _, n, _, _ in want)
        assert links > 10_000 and 0.99 * links < sum(n for _, n, _, _ in got) <= links
        assert len(got) == len(rows) and len(got & want) > 0.97 * len(want)


def test_odd_rows(spark):
    v, w = [1.0, 2.0, 3.0], [2.0, 4.0, 6.0]
    rows = [(1, v, 1), (2, w, 1), (3, v, 2), (4, v, None), (5, None, 1), (6, [], 1), (7, [0.0] * 3, 1), (8, [1.0, None, 3.0], 1), (9, [1.0, math.nan, 3.0], 1)]
    rows += [(10, [1.0, math.inf, 3.0], 1), (11, [1.0, 2.0], 1), (12, [-1.0, -2.0, -3.0], 1), (0, v, 1), (13, [*v, 0.0], 1), (14, [3e38] * 3, 3), (15, [1e-40] * 3, 3)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS node", "'x' AS copies", "2 AS vector")
    assert {tuple(r) for r in nv.near_vectors(frame).collect()} == brute(rows)
    assert nv.near_vectors(frame.limit(0)).count() == 0


def test_rows_without_an_id_or_with_the_same(spark):
    v, w = [1.0, 2.0], [-1.0, 2.0]
    rows = [(None, v, 1), (3, v, 1), (3, v, 1), (3, w, 1), (None, w, 2)]
    got = [tuple(r) for r in nv.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = [(3, 0, 3, True), (3, 2, 3, True), (3, 2, 3, True), (None, 0, None, False), (None, 2, 3, False)]
    assert sorted(got, key=str) == sorted(want, key=str)
