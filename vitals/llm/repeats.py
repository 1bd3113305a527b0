"""Periodic runs in texts: passages that repeat themselves at once, four times or more.

Generators and scrapers get stuck in loops ("very very very ...", a menu once
for each page).  A run is a stretch of words in which words ``period`` apart are
equal and which no neighbouring word extends.

A text's words are cut into aligned blocks of 2, 4, 8, ... words.  A run of
period q holds a whole block of more than q and at most 2q words, and the next
occurrence of that block, on one side at least, is exactly q words away.  So it
is enough to ask every block for its neighbouring occurrences: they are the
range successor and predecessor of its start among the suffixes that begin with
it, which a suffix array holds side by side and a wavelet tree finds in one
step for each bit.  The distance is the candidate period; comparing ever
shorter blocks then shows how far the run reaches.

Only stretches whose four-word sequences recur soon enough are looked at this
way, which leaves out nearly all prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.llm import text_arrays as ta

#: A run has at least this many words, and at least this many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


def _apart(codes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Codes that are equal only within a group."""
    return ta.mix(codes + groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def block_names(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``: an ordered number for the block of that length from each position.

    Equal blocks have equal numbers; a block cut off by the end equals no other.  Stops when all differ.
    """
    names = [np.unique(codes, return_inverse=True)[1]]
    width = 1
    while 2 * width <= longest and names[-1].max() + 1 < len(codes):
        after = np.zeros(len(codes), np.int64)
        after[:-width] = names[-1][width:] + 1
        names.append(np.unique(names[-1] * (len(codes) + 1) + after, return_inverse=True)[1])
        width *= 2
    return names


class WaveletTree:
    """Positions in a given order; finds the neighbours of a position within any range of that order."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            high = (values >> bit) & 1 > 0
            zeros = np.concatenate([[0], np.cumsum(~high)])
            self._levels.append((bit, zeros))
            values = np.concatenate([values[~high], values[high]])

    def below(self, low: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries of each range are less than ``value``."""
        out = np.zeros(len(low), np.int64)
        for bit, zeros in self._levels:
            zero_low, zero_end, high = zeros[low], zeros[end], (value >> bit) & 1 > 0
            out += np.where(high, zero_end - zero_low, 0)
            low = np.where(high, zeros[-1] + low - zero_low, zero_low)
            end = np.where(high, zeros[-1] + end - zero_end, zero_end)
        return out

    def nth(self, low: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The entry of each range that has ``n`` smaller ones."""
        out = np.zeros(len(low), np.int64)
        for bit, zeros in self._levels:
            zero_low, zero_end = zeros[low], zeros[end]
            high = n >= zero_end - zero_low
            out += np.where(high, 1 << bit, 0)
            n = np.where(high, n - (zero_end - zero_low), n)
            low = np.where(high, zeros[-1] + low - zero_low, zero_low)
            end = np.where(high, zeros[-1] + end - zero_end, zero_end)
        return out


def _neighbours(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions (first, second) where aligned blocks occur next, closer than their length."""
    size, queries = len(names[0]), [np.zeros((4, 0), np.int64)]
    for level, name in enumerate(names[1:], 1):
        width = 1 << level
        ends = np.concatenate([[0], np.cumsum(np.bincount(name))])
        at = np.arange(0, size - width + 1, width)
        low, end = ends[name[at]], ends[name[at] + 1]
        queries.append(np.stack([at, low, end, np.full(len(at), width)])[:, end - low > 1])
    at, low, end, width = np.concatenate(queries, 1)
    tree = WaveletTree(np.argsort(names[-1], kind="stable"))
    rank = tree.below(low, end, at)
    next_, before = rank + 1 < end - low, rank > 0
    later = np.stack([at[next_], tree.nth(low[next_], end[next_], rank[next_] + 1), width[next_]])
    earlier = np.stack([tree.nth(low[before], end[before], rank[before] - 1), at[before], width[before]])
    first, second, width = np.concatenate([later, earlier], 1)
    near = (second - first < width) & (2 * (second - first) >= width)
    return first[near], second[near]


def _reach(names: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Start, length and period of the stretch around each pair of positions in which words as far apart are equal."""
    start, period, end, size = first.copy(), second - first, second.copy(), len(names[0])
    for level in reversed(range(len(names))):
        width, name = 1 << level, names[level]
        at = np.minimum(end, size - width)
        end += width * ((at == end) & (name[at - period] == name[at]))
        at = np.maximum(start - width, 0)
        start -= width * ((at == start - width) & (name[at] == name[at + period]))
    return np.stack([start, end - start, period])


def _suspects(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of stretches outside which there is no run.

    In a run of period q the four-word sequence at each of the first 3q - 3
    positions, two at least, recurs q words on or sooner.
    """
    four = ta.sequence_hashes(codes, 4)
    order = np.argsort(four, kind="stable")
    again = four[order[1:]] == four[order[:-1]]
    gap = np.zeros(len(four) + 2, np.int64)
    gap[order[:-1][again] + 1] = order[1:][again] - order[:-1][again]
    first, end = np.flatnonzero((gap[1:] > 0) != (gap[:-1] > 0)).reshape(-1, 2).T
    if not len(first):
        return first, end
    least = np.minimum.reduceat(gap, np.stack([first + 1, end + 1], 1).ravel())[::2]
    size = end - first
    loops = size >= np.maximum(2, 3 * least - 3)
    return first[loops], np.minimum(len(codes), end + (size + 3) // 3 + 4)[loops]


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence of 64-bit word codes as columns start, length and period, by start, then period."""
    first, end = _suspects(codes)
    if not len(first):
        return np.zeros((3, 0), np.int64)
    size = end - first
    at = np.concatenate([[0], np.cumsum(size)])
    stretch = np.repeat(np.arange(len(first)), size)
    names = block_names(_apart(codes[np.arange(at[-1]) + (first - at[:-1])[stretch]], stretch), int(size.max()))
    start, length, period = _reach(names, *_neighbours(names))
    of = stretch[start]
    start = start + (first - at[:-1])[of]
    # A run that reaches the end of a stretch goes on beyond it, and the next stretch has it whole.
    whole = (length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)) & ((start + length < end[of]) | (end[of] == len(codes)))
    start, period, length = np.unique(np.stack([start, period, length])[:, whole], axis=1)
    return np.stack([start, length, period])


def kept_words(size: int, runs: np.ndarray) -> np.ndarray:
    """For each of ``size`` words whether no run holds it after its first period."""
    start, length, period = runs
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return np.cumsum(edges[:-1]) == 0


def _joined(data: np.ndarray, words: ta.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    rows = np.repeat(np.arange(len(words.rows) - 1), words.counts)[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    more = np.append(rows[1:] == rows[:-1], False)[: len(rows)]
    data, edges = np.append(data, np.uint8(0)), np.zeros(len(data) + 2, np.int8)
    data[ends[more]] = 0x20
    edges[starts] += 1
    edges[ends + more] -= 1
    sizes = np.bincount(rows, ends - starts + more, len(words.rows) - 1)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[np.cumsum(edges[:-1], dtype=np.int8) > 0]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length, period; by start, then period) and the text with each run cut to its first period.

    Words are what white space separates, and the text returned has one space
    between them.  One row for each row of ``docs``, whatever its id; a null or
    empty text has no runs and gives an empty text.  A text is taken whole in
    one task, in memory of about 200 bytes for each word of a repetitive stretch.
    """

    def collapsed(batches):
        for batch in batches:
            for first, end, data, offsets in ta.slices(batch.column("text")):
                words = ta.find_words(data, offsets, ta.NOT_SPACE)
                rows = np.repeat(np.arange(end - first), words.counts)
                runs = find_runs(_apart(ta.hash_spans(data, words.starts, words.ends), rows))
                text = _joined(data, words, kept_words(len(rows), runs))
                at = np.searchsorted(runs[0], words.rows).astype(np.int32)
                runs[0] -= words.rows[rows[runs[0]]]
                spans = pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays([pa.array(x) for x in runs], fields=list(_SPAN)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], spans, text.cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapsed, _FOUND)


def _listed(runs: Column) -> Column:
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one with its repeats in thousandths, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period;
    without runs its four columns are null.
    """
    found = collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    found = found.withColumn("longest", longest)
    length = -F.col("longest.rank")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(_listed(F.col("runs")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
