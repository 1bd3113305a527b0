"""The network's passes and held-out accuracy. Words, documents and labels are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from vitals.llm import toxicity


def test_blocks_do_not_change_a_score(monkeypatch):
    r = np.random.default_rng(2)
    net = toxicity.fit_network([], np.zeros(0))
    net.weights[:] = r.normal(size=len(net.weights))
    text = " ".join("w" + "abcdefgh"[i % 8] * (i % 5) + "xyz"[i % 3] for i in range(500))
    texts = pa.array([text, "", None, "one", text + " end"])
    whole = net.scores(texts)
    monkeypatch.setattr(toxicity, "_BLOCK", 7)
    assert np.allclose(whole, net.scores(texts)) and whole[1] == whole[2]
    vectors = net.embed(toxicity.word_buckets(texts)[0][:4])
    third = net.filters[2]
    assert np.allclose(net.answers(vectors)[1, -6:], vectors[1] @ third[0] + vectors[2] @ third[1] + vectors[3] @ third[2], atol=1e-5)


def test_held_out_documents(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("aeiklmnorst") for _ in range(r.randrange(1, 5)))
    docs, labels = [], []
    for i in range(900):
        words = [word() for _ in range(r.randrange(5, 120))]
        if i % 6 == 0:
            words.insert(r.randrange(len(words)), r.choice(["Vilezz,", "nastyqq", "wretchxx."]))
        docs.append((i, " ".join(words), "en" if i % 2 else "de", None))
        labels.append((i, int(i % 6 == 0)))
    docs += [(2000, None, None, None), (2001, "", "en", None), (None, "w " * 200_000 + "nastyqq", "en", None), (2002, "x", "fr", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, score string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_documents(frame, known).collect()
    assert len(got) == len(docs) and all(0 <= g.score <= 1 for g in got)
    held = [g for g in got if g.held_out and g.doc_id is not None and g.doc_id < 900]
    assert len(held) > 200 and np.mean([g.predicted == int(g.doc_id % 6 == 0) for g in held]) > 0.97
    assert next(g.predicted for g in got if g.doc_id is None) == 1
    assert {g.predicted for g in toxicity.score_documents(frame, known.limit(0)).collect()} == {0}
    assert toxicity.score_documents(frame.limit(0), known).count() == 0
