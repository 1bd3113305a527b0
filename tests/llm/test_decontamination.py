"""Winnowed overlaps against a search of every window. Texts are made up for the tests."""

import hashlib
import random
import re

from vitals.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items):
    windows = [(i, w[k : k + 13]) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 12))]
    for doc, text in docs:
        have, hit, found = words(text), set(), set()
        for item, window in windows:
            for k in range(len(have) - len(window) + 1):
                if have[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(map(str, found - {None}))).encode()).hexdigest()
        yield doc, len(have), len(hit), len(found - {None}), digest, bool(hit) and 20 * len(hit) >= len(have)


def test_overlaps_equal_brute_force(spark):
    r = random.Random(3)
    text = lambda n, vocabulary=40: " ".join(r.choice(["é", "Ü", "x1", "A"]) + str(r.randrange(vocabulary)) for _ in range(n))
    items = [(i, text(r.choice([0, 1, 2, 4, 5, 7, 12, 13, 14, 30, 60]), 1000)) for i in range(40)]
    items += [(3, "again " * 20), (3, "again " * 20), (None, text(20)), (99, None), (100, "the same, the same")]
    docs = [(0, None), (1, ""), (2, "again " * 30), (3, "... !"), (4, "The-Same the same the same")]
    for i in range(5, 120):
        parts = [text(r.randrange(30), 1000)]
        for _ in range(r.randrange(4)):
            passage = words(r.choice(items)[1])
            a = r.randrange(len(passage) + 1)
            parts += [", ".join(passage[a * r.randrange(2) :][: r.choice([12, 13, 25, 99])]).upper(), text(r.randrange(9))]
        docs.append((i, "\n".join(parts)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n_words", "2 AS mark")
    got = decontamination.contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = sorted(brute(docs, items))
    assert sum(row[5] for row in want) > 20
    assert sorted(map(tuple, got)) == want


def test_empty_sides_and_a_long_text(spark):
    docs = spark.createDataFrame([(1, "a b " * 300_000), (None, "c d"), (2, "c d"), (2, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.contamination(docs, none).collect()] == [0, 0, 0, 0]
    assert decontamination.contamination(docs.limit(0), none).count() == 0
    items = spark.createDataFrame([(7, "b a b"), (8, "d")], "item_id long, text string")
    got = {(r.doc_id, r.n_words, r.n_hit) for r in decontamination.contamination(docs, items).collect()}
    assert got == {(1, 600_000, 599_999), (None, 2, 1), (2, 2, 1), (2, 1, 1)}
