"""Content-defined chunks and neighbours by id. Texts are made up for the tests."""

import hashlib
import random

import numpy as np

from vitals.llm import fingerprints as fp


def text(seed, n):
    r = random.Random(seed)
    return "".join(r.choice("abcdefgh é\n") for _ in range(n))


def test_gear_hash_equals_its_definition():
    data = np.frombuffer(text(1, 200).encode(), np.uint8)
    want = [sum(int(fp._GEAR[data[i - k]]) << k for k in range(min(16, i + 1))) % 65536 for i in range(len(data))]
    assert fp.gear_hashes(data).tolist() == want


def test_chunks_survive_a_shift():
    body = text(2, 6000)
    a, b, c = fp.fingerprints([body.encode(), ("inserted " + body).encode(), text(3, 6000).encode()])
    assert fp.containment(a, b) > 0.95 and fp.containment(a, c) == 0 and fp.containment(a, a) == 1
    sizes = (fp.fingerprints([body.encode()])[0] & np.uint64(255)).astype(int)
    assert sizes.max() <= fp.MOST and 30 < sizes.mean() < 80


def test_edited_copies_of_all_rows(spark):
    rows = [(i, text(i, i * 7 % 900)) for i in range(0, 900, 3)] + [(5, None), (7, "x"), (7, "x"), (7, "y"), (2000, "z" * 250_000), (None, "last")]
    got = fp.edit_likeness(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS run", "2 AS key")).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    want = set()
    for (doc, a), (_, b) in zip(order, order[1:] + order[:1]):
        a, b = a or "", b or ""
        want.add((doc, len(a), hashlib.sha256((a[: len(a) - len(a) // 2] + b[: len(a) // 2]).encode()).hexdigest()))
    assert len(got) == len(rows) and {tuple(r[:3]) for r in got} == want
    long = [r for r in got if r.n_chars > 500 and r.doc_id != 2000]
    assert all(0.2 < r.near_edited < 0.8 for r in long) and max(r.near_next for r in long) < 0.2


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert [(r.near_edited, r.near_next) for r in fp.edit_likeness(docs).collect()] == [(0.0, 1.0)]
    assert fp.edit_likeness(docs.limit(0)).count() == 0
