"""Text statistics, boosted trees and held-out accuracy. Documents and labels are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from vitals.llm import quality


def test_statistics_see_the_whole_text():
    clean = "A plain sentence, as people write them. " * 500
    a, b, none, null = quality.text_statistics(pa.array([clean, clean + "#### " * 500, "", None]))
    assert b[6] > a[6] == 0 and b[11] > a[11] and (none == null).all() and np.isfinite(none).all()


def test_flat_traversal_equals_walking_the_tree():
    r = np.random.default_rng(1)
    x, noise = r.normal(size=(3000, 4)).astype(np.float32), r.normal(size=3000)
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5) | (noise > 3)).astype(float)
    model = quality.fit_trees(x, y, trees=30, depth=3)
    for row, got in zip(x[:50], model.scores(x[:50])):
        total = model.base
        for t in range(30):
            node = 0
            while node < 7:
                node = 2 * node + 1 + int(row[model.feature[t, node]] > model.threshold[t, node])
            total += model.leaf[t, node - 7]
        assert abs(1 / (1 + np.exp(-total)) - got) < 1e-9
    test = r.normal(size=(2000, 4)).astype(np.float32)
    assert (((test[:, 0] > 0) ^ (test[:, 2] > 0.5)) == (model.scores(test) > 0.5)).mean() > 0.95


def test_held_out_documents(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("aeiklmnorst") for _ in range(r.randrange(1, 9)))
    docs, labels = [], []
    for i in range(700):
        good = i % 4 > 0
        words = [word() for _ in range(r.randrange(20, 200))]
        docs.append((i, ". ".join(words) if good else "### ".join(words), None))
        labels.append((i, int(good), 0))
    docs += [(700, None, "en"), (701, "", None), (None, "w " * 200_000, None), (3, "again", None)]
    labels += [(None, 1, 0), (9999, None, None), (3, 1, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = quality.score_documents(frame, known).collect()
    assert len(got) == len(docs) and all(0 <= g.score <= 1 for g in got)
    held = [g for g in got if g.held_out and g.doc_id is not None and g.doc_id < 700 and g.doc_id != 3]
    assert len(held) > 80 and all(g.predicted == int(g.doc_id % 4 > 0) for g in held)
    assert {g.score for g in quality.score_documents(frame, known.limit(0)).collect()} == {0.5}
    assert quality.score_documents(frame.limit(0), known).count() == 0
