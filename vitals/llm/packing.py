"""Packing documents into training sequences by length patterns.

Only the histogram of document lengths matters for a good packing, and it is
small however many documents there are.  Patterns of two or three lengths that
fill a sequence exactly are enumerated, non-negative least squares fits how
often to repeat each so that together they use up the histogram, and the
rounded repeats are taken.  What remains, short documents above all, is packed
longest first, each time with the lengths, however many, that leave least
room.  Each document then finds its place from its length and its rank among
documents of that length.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.llm import text_arrays as ta
from vitals.llm.tables import text_table

CAPACITY = 2048
#: Ends every document.
END_TOKEN = 0
#: The vocabulary's one added token: its text is never cut further.
MARKER, MARKER_ID = "<|endoftext|>", 50256
#: Partner lengths tried for each length when patterns of three are enumerated.
PARTNERS = 24
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
#: Distinct chunks whose ids a worker remembers before it starts afresh.
_REMEMBERED = 600_000

_SPACE = ta.byte_class((0x09, 0x0D), (0x20, 0x20))
_LETTER = ta.byte_class((0x41, 0x5A), (0x61, 0x7A))
#: White space and the ASCII characters that some tools take for it.
_BLANK = _SPACE | ta.byte_class((0x1C, 0x1F))


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from the text of a rank file (token in base 64 and rank, by line)."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks={b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _after_letter(data: np.ndarray) -> np.ndarray:
    """For each byte but the first: whether an ASCII letter or one of U+00C0 to U+00FF (signs left out) ends before it."""
    letter = _LETTER[data[:-1]]
    letter[1:] |= (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
    return letter


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens.

    Tokens never run from a letter into something else, nor from any visible
    character into white space, so the ids of a text are those of its chunks
    in a row.  Rarer characters are left uncut, which only makes chunks longer.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        letter = _after_letter(data)
        cut[1:] = (letter & ~_LETTER[data[1:]] & (data[1:] < 0x80)) | (_SPACE[data[1:]] & ~_BLANK[data[:-1]] & (data[:-1] < 0x80))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Token ids of whole texts, as little-endian 32-bit bytes; each chunk is encoded once and remembered."""

    def __init__(self, ranks: bytes):
        self._encoding = encoding(ranks)
        self._token_bytes = np.array([len(self._encoding.decode_single_token_bytes(i)) for i in range(self._encoding.n_vocab)])
        self._known: dict[int, bytes] = {}

    def _learn(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk.  Those of a space and a word are encoded in one call, as they stay apart when joined."""
        words = [c for c in chunks if c[0] == 0x20 and _LETTER[c[-1]]]
        ids = np.array(self._encoding.encode_ordinary(b"".join(words).decode()), "<u4")
        bounds = np.searchsorted(np.cumsum(self._token_bytes[ids]), np.cumsum([len(w) for w in words]), side="left") + 1 if words else []
        spans = zip([0, *bounds[:-1]], bounds)
        encode = self._encoding.encode_ordinary
        return [ids[slice(*next(spans))].tobytes() if c[0] == 0x20 and _LETTER[c[-1]] else np.array(encode(c.decode()), "<u4").tobytes() for c in chunks]

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        if not pc.any(pc.match_substring(texts, MARKER)).as_py():
            yield from self._plain(texts)
            return
        marker = np.array([MARKER_ID], "<u4").tobytes()
        for text in texts.to_pylist():
            yield marker.join(self._plain(pa.array((text or "").split(MARKER), pa.string())))

    def _plain(self, texts: pa.Array) -> Iterator[bytes]:
        for _, _, data, offsets in ta.slices(texts):
            starts = chunk_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            keys, first, which = np.unique(ta.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            keys = keys.tolist()
            ids = [self._known.get(key) for key in keys]
            new = [k for k, found in enumerate(ids) if found is None]
            for k, learned in zip(new, self._learn([data[starts[i] : ends[i]].tobytes() for i in first[new]])):
                self._known[keys[k]] = ids[k] = learned
            parts = [ids[k] for k in which.tolist()]
            rows = np.searchsorted(starts, offsets)
            for first, end in zip(rows[:-1], rows[1:]):
                yield b"".join(parts[first:end])


@cache
def _encoder(ranks: bytes) -> ChunkEncoder:
    return ChunkEncoder(ranks)


def pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenized documents cut into pieces of at most ``capacity`` tokens.

    Every row of ``docs`` (doc_id, text; null text: empty) gives its ids and an
    end token, repeated rows each for themselves.  Only the first piece of a long document may be shorter than
    the capacity.  ``ids`` is null unless asked for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches):
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), _encoder(shared.value)(batch.column("text"))):
                ids += end
                total = len(ids) // 4
                bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc, k, a, b - a, zlib.crc32(part), part if keep_ids else None))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [x.split()[0] for x in _PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def length_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0: none) that fill a sequence exactly.

    ``counts[n]`` is the number of pieces of length n.
    """
    capacity = len(counts) - 1
    present = np.flatnonzero(counts)
    spread = present[np.linspace(0, len(present) - 1, min(PARTNERS, len(present))).astype(int)]
    first, second = (x.ravel() for x in np.meshgrid(present, np.append(spread, 0)))
    fits = first + second <= capacity
    first, second = first[fits], second[fits]
    third = capacity - first - second
    exact = (third == 0) | (counts[third] > 0)
    return np.unique(np.sort(np.stack([first, second, third], 1)[exact], 1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths add up closest to ``counts``.

    Accelerated projected gradient steps; lengths weigh by their tokens.
    """
    weight = np.arange(len(counts)) / len(counts)
    used = lambda x: weight * np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts)) * (np.arange(len(counts)) > 0)
    back = lambda r: (weight * r)[patterns].sum(1)
    goal = weight * counts
    probe = np.ones(len(patterns))
    for _ in range(12):
        probe = back(used(probe))
        norm = np.linalg.norm(probe) or 1.0
        probe /= norm
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        step = np.maximum(0, y - back(used(y) - goal) / (1.05 * norm))
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = step + (momentum - 1) / after * (step - x)
        x, momentum = step, after
    return x


def fullest_sequence(counts: np.ndarray) -> list[int]:
    """The longest length and those that leave least room beside it, long ones preferred.

    Bit s of a number in ``sums`` tells whether pieces of the lengths so far can add up to s.
    """
    longest = int(np.flatnonzero(counts)[-1])
    room = len(counts) - 1 - longest
    spare = [(n, min(int(counts[n]) - (n == longest), room // n)) for n in np.flatnonzero(counts[: room + 1]).tolist()]
    sums = [1]
    for n, copies in spare:
        reached, step = sums[-1], 1
        while copies > 0:
            reached |= reached << n * min(step, copies)
            copies, step = copies - step, 2 * step
        sums.append(reached & ((2 << room) - 1))
    lengths, goal = [longest], sums[-1].bit_length() - 1
    for (n, copies), before in zip(reversed(spare), reversed(sums[:-1])):
        used = next(k for k in range(min(copies, goal // n), -1, -1) if before >> (goal - k * n) & 1)
        lengths += [n] * used
        goal -= used * n
    return lengths


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths with repeats that use every piece exactly once."""
    left, plan = counts.astype(np.int64).copy(), []
    capacity = len(counts) - 1

    def take(lengths: list[int], repeats: int) -> None:
        need = np.bincount(lengths, minlength=capacity + 1)
        repeats = int(min(repeats, (left[need > 0] // need[need > 0]).min()))
        if repeats > 0:
            left[need > 0] -= repeats * need[need > 0]
            plan.append((lengths, repeats))

    take([capacity], int(left[capacity]))
    if left.any():
        patterns = length_patterns(left)
        repeats = fit_repeats(patterns, left)
        order = np.argsort(-repeats, kind="stable")
        for k in order[repeats[order] >= 1]:
            take([int(n) for n in patterns[k] if n], int(repeats[k]))
    while left.any():
        take(fullest_sequence(left), int(left.max()))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> Callable:
    """Column function from (length, rank among pieces of that length) to sequence and offset."""
    rows, base = [], 0
    for lengths, repeats in plan:
        for offset, length in zip(np.cumsum([0, *lengths]), lengths):
            rows.append((length, base, offset, repeats))
        base += repeats
    length, base, offset, repeats = np.array(rows or [(0, 0, 0, 0)], np.int64).T
    order = np.argsort(length, kind="stable")
    length, base, offset, repeats = length[order], base[order], offset[order], repeats[order]
    total = np.cumsum(repeats) - repeats
    starts = np.searchsorted(length, np.arange(length[-1] + 2))
    place = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    @F.arrow_udf(place)
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        at = total[starts[lengths.to_numpy()]] + ranks.to_numpy()
        slot = np.searchsorted(total, at, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(base[slot] + at - total[slot]), pa.array(offset[slot])], ["sequence_id", "offset"])

    return placed


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``parts`` (from ``pieces``) with sequence_id and offset; sequences are filled from 0 without gaps.

    Parts are ranked within their length in two steps, over buckets of ids and
    within each bucket, so a length that very many share is no single task.
    """
    parts = parts.checkpoint()
    histogram = {r.length: r["count"] for r in parts.groupBy("length").count().collect()}
    counts = np.array([histogram.get(n, 0) for n in range(capacity + 1)])
    buckets = max(64, int(counts.sum()) // 20_000)
    ranked = parts.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = ranked.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("bucket")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32"))
    ranked = ranked.withColumn("within", within).join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"])
    placed = ranked.withColumn("place", _places(plan_sequences(counts))("length", F.col("before") + F.col("within") - 1))
    return placed.select(*parts.columns, "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and token ids of whole sequences, for pieces that kept their ids."""
    joined = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.concat_ws("", F.transform(joined, lambda p: p["ids"]))).alias("ids"))


def read_ranks(path: str | None = None) -> bytes:
    """A rank file; ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR by default."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document of ``documents`` lies in the training sequences."""
    return pack(pieces(text_table(spark, folder, "documents"), read_ranks())).drop("ids")
