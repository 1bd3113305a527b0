"""Periodic runs against brute force. Texts are made up for the tests."""

import hashlib
import random

import numpy as np

from vitals.llm import repeats


def brute(codes):
    """Every maximal stretch of smallest period q, by comparing all words q apart."""
    n, found = len(codes), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and codes[end] == codes[end - q]:
                end += 1
            part = codes[start:end]
            if len(part) >= max(6, 4 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.append([start, end - start, q])
            start = end - q + 1
    return sorted(found)


def looping(r):
    """Words of a few kinds with loops, loops within loops, and loops with one word changed."""
    codes = []
    for _ in range(r.randrange(1, 7)):
        part = [r.randrange(r.choice([1, 2, 3, 9, 1000])) for _ in range(r.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 33]))]
        part = part * r.choice([1, 2, 3, 4, 5, 9])
        part = part[: r.randrange(1, len(part) + 1)] * r.choice([1, 1, 1, 4])
        if r.random() < 0.3:
            part[r.randrange(len(part))] = 5
        codes += part
    return codes


def test_runs_equal_brute_force():
    r = random.Random(4)
    total = 0
    for _ in range(1500):
        codes = looping(r)
        want = brute(codes)
        total += len(want)
        assert repeats.find_runs(np.array(codes, np.uint64)).T.tolist() == want, codes
    assert total > 1500


def test_neighbours_in_ranges_of_a_wavelet_tree():
    r = np.random.default_rng(1)
    for size in (1, 2, 7, 64, 100):
        values = r.permutation(size)
        tree = repeats.WaveletTree(values)
        for _ in range(30):
            low, end = sorted(r.integers(0, size + 1, 2))
            at = int(r.integers(0, size))
            part = np.sort(values[low:end])
            assert tree.below(*(np.array([x]) for x in (low, end, at)))[0] == (part < at).sum()
            for n, value in enumerate(part):
                assert tree.nth(*(np.array([x]) for x in (low, end, n)))[0] == value


def test_documents(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    long = "x " * 300_000
    rows = [(1, "go home  go home\tgo home go home now"), (1, "a a a a a"), (2, None), (3, ""), (None, "b b b b b b é"), (4, long), (5, "c d " * 9 + "e " * 18)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "'x' AS start")
    got = {(x.doc_id, x.n_runs, x.start, x.length, x.period, x.exponent_milli, x.runs_sha256, x.collapsed_sha256) for x in repeats.run_summary(docs).collect()}
    assert got == {
        (1, 1, 0, 8, 2, 4000, sha("0,8,2\n"), sha("go home now")),
        (1, 0, None, None, None, None, sha(""), sha("a a a a a")),
        (2, 0, None, None, None, None, sha(""), sha("")),
        (3, 0, None, None, None, None, sha(""), sha("")),
        (None, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("b é")),
        (4, 1, 0, 300_000, 1, 300_000_000, sha("0,300000,1\n"), sha("x")),
        (5, 2, 0, 18, 2, 9000, sha("0,18,2\n18,18,1\n"), sha("c d e")),
    }
    assert repeats.run_summary(docs.limit(0)).count() == 0
