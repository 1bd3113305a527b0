"""Spelling variants against brute force. Texts and words are made up for the tests."""

import random
import re
from collections import Counter

from vitals.llm import spelling


def edits(word, letters):
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def brute(texts):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    letters, forms, out = {c for w in words for c in w}, {}, {}
    for word, n in words.items():
        near = sorted((-words[w], w) for w in edits(word, letters) if w in words)
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[word] = n, len(near)
    rows = set()
    for word, (n, n_near) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, n_near, words.get(forms[word])))
    return rows


def corpus(seed, size):
    r = random.Random(seed)
    stems = ["".join(r.choice("abcdeé" if r.random() < 0.5 else "abcdefghijklmnopqrstuvwxyzßÉ÷") for _ in range(r.randrange(4, 11))) for _ in range(size)]
    words = []
    for stem in stems:
        times = r.choice([2, 4, 9, 30])
        while times > 1:
            words += [stem] * times
            stem = r.choice(sorted(edits(stem, "abcé")))
            times //= r.choice([1, 2, 3, 4])
            if r.random() < 0.1:
                break
    words += ["x" * 400] * 3 + ["x" * 401] * 6 + ["Ab", "QUITE", "quite", "Quite"]
    r.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "42, 7_7"]


def test_variants_equal_brute_force(spark, monkeypatch):
    for part_words, sample in ((20_000, 200_000), (40, 300)):
        monkeypatch.setattr(spelling, "PART_WORDS", part_words)
        monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
        texts = corpus(part_words, 250)
        want = brute(texts)
        assert sum(r[1] != r[2] and r[1] is not None for r in want) > 5
        docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
        got = spelling.spelling_variants(docs).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0


def test_one_edit():
    r = random.Random(2)
    for width in range(1, 8):
        other = ["".join(r.choice("ab") for _ in range(width)) for _ in range(500)]
        one = ["".join(r.choice("ab") for _ in range(width - r.randrange(2))) for _ in other]
        got = spelling.one_edit(spelling.spelled(one, width), spelling.spelled(other, width))
        assert got.tolist() == [b in edits(a, "ab") for a, b in zip(one, other)]
