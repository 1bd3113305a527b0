"""Spelling variants: words one inserted, deleted or replaced letter apart, each led to its most frequent form.

A word becomes a point: how often it holds each letter.  One edit moves that
point by at most two steps (L1 distance; one for an insertion, exactly two for
a replacement), so near words lie in a small box around it.  A k-d tree for each
word length splits the points letter by letter, and a search leaves out every
branch whose box is too far away.  Only words that are close enough in letter
counts are compared letter by letter.  Each length is searched by the words of
that length and by those one letter shorter, which finds every pair.

The upper levels of the trees come from a bounded sample of the words and deal
them into parts of about ``PART_WORDS``; a word is a point of one part and a
search in the few parts that its box reaches.  Every part is built and searched
in a task of its own, so a common length costs more parts, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.llm import text_arrays as ta
from vitals.llm.labelled import share_of

#: Words are counted from this length and this number of occurrences on.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A form is at least this many times as frequent as the word that it explains.
FORM_RATIO = 2
#: Words that the upper levels of the trees are fitted on, about so many at most, and words for each part.
SAMPLE_WORDS, PART_WORDS = 200_000, 20_000
#: Points in the smallest branches.
LEAF_WORDS = 256
#: Letters of ASCII and of U+00C0 to U+00FF.
_LETTERS = [*range(0x61, 0x7B), *range(0xC0, 0x100)]
_ASCII, _PAD = ta.byte_class((0x61, 0x7A)), 255


def find_runs_of_letters(data: np.ndarray, offsets: np.ndarray) -> ta.Words:
    """Maximal runs of letters in lower-cased UTF-8; U+00C0 to U+00FF are the byte C3 and one more."""
    accented = data == 0xC3
    inside = _ASCII[data] | accented
    inside[1:] |= accented[:-1]
    return ta.find_words(inside.view(np.uint8), offsets, np.array([False, True]))


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n for every word of ``text`` that is long and frequent enough; A to Z are lower-cased.

    Equal words are counted for about a megabyte of text at a time, and again in
    each task, so frequent ones are few rows.  Null texts hold none.
    """

    def counted(batches):
        for batch in batches:
            for _, _, data, offsets in ta.slices(batch.column("text")):
                data = ta.LOWER[data]
                words = find_runs_of_letters(data, offsets)
                letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                long = letters[words.ends] - letters[words.starts] >= LEAST_LETTERS
                starts, ends = words.starts[long], words.ends[long]
                _, first, n = np.unique(ta.hash_spans(data, starts, ends), return_index=True, return_counts=True)
                order = np.argsort(first)
                starts, ends = starts[first[order]], ends[first[order]]
                edges = np.zeros(len(data) + 1, np.int8)
                edges[starts] += 1
                edges[ends] -= 1
                sizes = np.concatenate([[0], np.cumsum(ends - starts)])
                spelled = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(sizes), pa.py_buffer(data[np.cumsum(edges[:-1], dtype=np.int8) > 0]))
                yield pa.RecordBatch.from_arrays([spelled.cast(pa.string()), pa.array(n[order])], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def spelled(words: list[str], width: int) -> np.ndarray:
    """The letters of each word by number, one word a row, filled up to ``width``."""
    number = np.full(0x100, _PAD, np.uint8)
    number[_LETTERS] = np.arange(len(_LETTERS))
    out = np.full((len(words), width), _PAD, np.uint8)
    out[np.arange(width) < np.array([len(w) for w in words], int)[:, None]] = number[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    return out


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each row of ``spelled`` holds each letter, 127 at most."""
    counts = np.zeros((len(letters), len(_LETTERS)), np.int8)
    for column in letters.T:
        rows = np.flatnonzero(column != _PAD)
        counts[rows, column[rows]] += counts[rows, column[rows]] < 127
    return counts


@dataclass
class Branch:
    """A box of points, split where ``letter`` occurs more than ``most`` times, or its points."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray | None = None
    letter: int = 0
    most: int = 0
    sides: tuple[Branch, Branch] | None = None

    def leaves(self) -> Iterator[Branch]:
        if self.sides is None:
            yield self
        else:
            for side in self.sides:
                yield from side.leaves()


def grow(counts: np.ndarray, points: np.ndarray, size: int) -> Branch:
    """A k-d tree over rows of ``counts``; branches of up to ``size`` points, or of equal ones, stay whole."""
    own = counts[points]
    branch = Branch(own.min(0), own.max(0), points)
    if len(points) > size:
        more = np.stack([(own > k).sum(0) for k in range(4)])
        balance = np.minimum(more, len(points) - more)
        most, letter = np.unravel_index(balance.argmax(), balance.shape)
        if balance[most, letter] == 0 and (branch.low < branch.high).any():
            letter = int((branch.high - branch.low).argmax())
            most = int(branch.low[letter])
        beyond = own[:, letter] > most
        if 0 < beyond.sum() < len(points):
            branch.letter, branch.most, branch.points = int(letter), int(most), None
            branch.sides = grow(counts, points[~beyond], size), grow(counts, points[beyond], size)
    return branch


def search(branch: Branch, counts: np.ndarray, asked: np.ndarray, steps: int) -> Iterator[tuple[Branch, np.ndarray]]:
    """Leaves and those of the rows ``asked`` of ``counts`` that are within ``steps`` of the leaf's box."""
    own = counts[asked]
    away = np.maximum(branch.low - own, 0).sum(1, dtype=np.int32) + np.maximum(own - branch.high, 0).sum(1, dtype=np.int32)
    asked = asked[away <= steps]
    if len(asked):
        if branch.sides is None:
            yield branch, asked
        else:
            for side in branch.sides:
                yield from search(side, counts, asked, steps)


def one_edit(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For rows of ``spelled``: whether ``other`` is ``one`` with exactly one letter replaced or, where ``one`` is a letter shorter, with one more."""
    apart = one != other
    replaced = apart.sum(1) == 1
    if not one.shape[1]:
        return replaced
    shorter = one[:, -1] == _PAD
    start = np.where(shorter, apart.argmax(1), 0)
    shifted = (one[:, :-1] == other[:, 1:]) | (np.arange(one.shape[1] - 1) < start[:, None])
    return np.where(shorter, shifted.all(1), replaced)


def _shared_letters(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matrices whose product is the number of letters that two words have in common."""
    columns = [(k, np.flatnonzero((one > k).any(0) & (other > k).any(0))) for k in range(min(one.max(initial=0), other.max(initial=0)))]
    return tuple(np.concatenate([x[:, :0], *(x[:, at] > k for k, at in columns)], 1).astype(np.float32) for x in (one, other))


def near_pairs(points: np.ndarray, asking: np.ndarray) -> np.ndarray:
    """Row numbers (asking, point) of words one edit apart; points have one length, askers that length or one less."""
    counts, asked_counts = letter_counts(points), letter_counts(asking)
    point_units, asked_units = _shared_letters(counts, asked_counts)
    tree = grow(counts, np.arange(len(points)), LEAF_WORDS)
    size, asked_size = counts.sum(1, dtype=np.int64), asked_counts.sum(1, dtype=np.int64)
    shorter = asking[:, -1] == _PAD
    found = [np.zeros((2, 0), np.int64)]
    for steps, group in ((2, np.flatnonzero(~shorter)), (1, np.flatnonzero(shorter))):
        for leaf, asked in search(tree, asked_counts, group, steps):
            for some in np.array_split(asked, len(asked) // 4096 + 1):
                away = asked_size[some][:, None] + size[leaf.points] - 2 * (asked_units[some] @ point_units[leaf.points].T)
                a, p = np.nonzero(away <= steps)
                a, p = some[a], leaf.points[p]
                for part in np.array_split(np.arange(len(a)), len(a) * points.shape[1] // 10_000_000 + 1):
                    near = one_edit(asking[a[part]], points[p[part]])
                    found.append(np.stack([a[part][near], p[part][near]]))
    return np.concatenate(found, 1)


def fit_parts(words: DataFrame) -> dict[int, tuple[Branch, int]]:
    """For each word length the upper levels of its tree, fitted on a bounded sample, and the number of its first part.

    A sampled word stands for as many as the sample leaves out.  Boxes grow to
    everything between the splits, so that they hold the words not sampled too.
    """
    total = words.count()
    sample = [r.word for r in words.filter(share_of("word", SAMPLE_WORDS, total)).select("word").collect()]
    size = max(1, int(PART_WORDS * len(sample) / max(total, 1)))
    trees, part = {}, 0
    for length in sorted({len(w) for w in sample}):
        own = letter_counts(spelled([w for w in sample if len(w) == length], length))
        tree = grow(own, np.arange(len(own)), size)
        _open(tree, np.zeros(own.shape[1], np.int8), np.full(own.shape[1], 127, np.int8))
        trees[length] = tree, part
        part += sum(1 for _ in tree.leaves())
    return trees


def _open(branch: Branch, low: np.ndarray, high: np.ndarray) -> None:
    branch.low, branch.high, branch.points = low, high, None
    if branch.sides:
        below, above = high.copy(), low.copy()
        below[branch.letter], above[branch.letter] = branch.most, branch.most + 1
        _open(branch.sides[0], low, below)
        _open(branch.sides[1], above, high)


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for both directions of every pair of near words; ``words`` holds word and n, each word once.

    Words of a length that the sample lacks share one part for each length.
    """
    trees = words.sparkSession.sparkContext.broadcast(fit_parts(words))

    def dealt(batches):
        """Each word as a point of its part and as a search of every part that may hold a near word."""
        for batch in batches:
            found, all_counts = batch.column("word").to_pylist(), batch.column("n")
            lengths = np.array([len(w) for w in found], int)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(spelled([found[i] for i in rows], length))
                for target, steps in ((length, 0), (length, 2), (length + 1, 1)):
                    tree, part = trees.value.get(target, (None, -target))
                    reached = [(part, np.arange(len(rows)))]
                    if tree:
                        numbers = {id(leaf): part + k for k, leaf in enumerate(tree.leaves())}
                        reached = [(numbers[id(leaf)], asked) for leaf, asked in search(tree, counts, np.arange(len(rows)), steps)]
                    for number, asked in reached:
                        at = pa.array(rows[asked])
                        columns = [pa.array(np.full(len(asked), number, np.int64)), pa.array(np.full(len(asked), steps == 0)), batch.column("word").take(at), all_counts.take(at)]
                        yield pa.RecordBatch.from_arrays(columns, ["part", "point", "word", "n"])

    def searched(part: pa.Table) -> pa.Table:
        point = part["point"].to_numpy()
        points, asking = part.filter(pa.array(point)), part.filter(pa.array(~point))
        there = points["word"].to_pylist()
        if not there:
            return points.select(["word", "word", "n"]).rename_columns(["word", "near", "near_n"])
        asked = spelled(asking["word"].to_pylist(), len(there[0]))
        a, p = near_pairs(spelled(there, len(there[0])), asked)
        back = asked[a, -1] == _PAD
        words, near = (pa.concat_tables([x.take(pa.array(i)), y.take(pa.array(j[back]))]) for x, i, y, j in ((asking, a, points, p), (points, p, asking, a)))
        return pa.table({"word": words["word"], "near": near["word"], "near_n": near["n"]})

    parts = words.select("word", "n").mapInArrow(dealt, "part long, point boolean, word string, n long")
    return parts.groupBy("part").applyInArrow(searched, "word string, near string, near_n long")


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` (word, form, ...) with ``root``: the last form reached from each word, itself where it has none.

    Forms are at least twice as frequent as their words, so chains are short;
    each round doubles the steps taken.
    """
    known = words.withColumn("root", F.coalesce("form", "word")).checkpoint()
    while True:
        steps = known.filter("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = known.join(steps, "root", "left").select(*words.columns, F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if known.filter("moved").isEmpty():
            return known.drop("moved")
        known = known.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of the documents' ``text``.

    A word's form is the most frequent near word (the first in code-point order
    among equals), if that is at least ``FORM_RATIO`` times as frequent.  Ids
    and repeated rows don't matter: every occurrence counts.  No texts, no rows.
    """
    words = word_counts(docs).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.rank")
    led = form_n >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(led, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, form_n).alias("form_n")
    )
    return with_roots(found).select("word", "form", "root", "n", "n_near", "form_n")
