"""Benchmark decontamination by winnowing.

Of every nine neighbouring 5-word hashes of a text, the smallest is kept as a
fingerprint.  Two texts that share 13 words in a row share those nine hashes,
so they keep the same smallest one: no shared span of 13 words is missed,
while only about a fifth of all positions are kept.  Fingerprints that
documents and benchmark items have in common are then extended word by word to
both sides, and spans of 13 equal words or more count.  Items of fewer words
count when a document holds them whole.

Documents are read once.  A bitmap of fixed size, filled with the benchmark's
fingerprints, lets nearly only true hits out of the first pass, whatever the
size of either side; those are joined by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm import text_arrays as ta
from vitals.llm.tables import text_table

#: Words in a row that count as a match.
SPAN = 13
#: Words of a fingerprint; windows hold ``SPAN - GRAM + 1`` of them.
GRAM = 5
_BEFORE = SPAN - GRAM
_WIDTH = _BEFORE + SPAN
#: The bitmap's size: 2 MB while shared, 16 MB unpacked in a worker.
BITMAP_BITS = 1 << 24

_MARKS = "array<struct<mark: long, at: long, around: binary>>"
_MARK_TYPE = pa.list_(pa.struct([("mark", pa.int64()), ("at", pa.int64()), ("around", pa.binary())]))


def _smallest_around(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by its first position."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def winnow(grams: np.ndarray, width: int = SPAN - GRAM + 1) -> np.ndarray:
    """Flags of the hashes that are the smallest of some run of ``width`` neighbours."""
    if len(grams) < width:
        return np.zeros(len(grams), bool)
    least = _smallest_around(grams, width)
    padded = np.concatenate([np.zeros(width - 1, grams.dtype), least, np.zeros(width - 1, grams.dtype)])
    return ~_smallest_around(~padded, width) == grams


def _marks(words: ta.Words, hashes: np.ndarray, lengths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and values: winnowed fingerprints, then every sequence of each of the shorter ``lengths``."""
    grams = ta.sequence_hashes(hashes, GRAM)
    at = np.flatnonzero(winnow(grams) & ta.whole_in_row(words, GRAM))
    yield at, grams[at]
    for length in lengths:
        at = np.flatnonzero(ta.whole_in_row(words, length))
        yield at, ta.mix(ta.sequence_hashes(hashes, length)[at] + np.uint64(length))


def _around(words: ta.Words, hashes: np.ndarray, at: np.ndarray, outside: int) -> np.ndarray:
    """Word hashes from ``_BEFORE`` words before each position on; ``outside`` stands beyond the text."""
    row = np.searchsorted(words.rows, at, side="right") - 1
    places = at[:, None] + np.arange(-_BEFORE, SPAN)
    inside = (places >= words.rows[row][:, None]) & (places < words.rows[row + 1][:, None])
    return np.where(inside, hashes[np.clip(places, 0, len(hashes) - 1)], np.uint64(outside))


def _read(texts: pa.Array) -> Iterator[tuple[ta.Words, np.ndarray]]:
    for _, _, data, offsets in ta.slices(texts):
        data = ta.LOWER[data]
        words = ta.find_words(data, offsets, ta.ALNUM)
        yield words, ta.hash_spans(data, words.starts, words.ends)


def _marked(row: np.ndarray, mark: np.ndarray, at: np.ndarray, around: np.ndarray, rows: int) -> pa.Array:
    """Marks sorted by row, as one list for each row."""
    raw = around.astype("<u8").tobytes()
    blobs = pa.array([raw[i : i + 8 * _WIDTH] for i in range(0, len(raw), 8 * _WIDTH)], pa.binary())
    items = pa.StructArray.from_arrays([pa.array(mark.view(np.int64)), pa.array(at), blobs], fields=list(_MARK_TYPE.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), items)


def _scan(texts: pa.Array, lengths: list[int], bitmap: np.ndarray | None) -> tuple[np.ndarray, pa.Array]:
    """Words and marks of each text.

    With a bitmap, the texts are documents and only marks in it are kept.
    Without, they are benchmark items: an item shorter than ``SPAN`` has one
    mark, that of the whole item.
    """
    counts, lists = [], []
    for words, hashes in _read(texts):
        found = []
        for k, (at, mark) in enumerate(_marks(words, hashes, lengths)):
            if bitmap is not None:
                keep = bitmap[mark & np.uint64(BITMAP_BITS - 1)]
            else:
                size = words.counts[np.searchsorted(words.rows, at, side="right") - 1]
                keep = size == lengths[k - 1] if k else size >= SPAN
            found.append((at[keep], mark[keep]))
        at, mark = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at, kind="stable")
        at, mark = at[order], mark[order]
        row = np.searchsorted(words.rows, at, side="right") - 1
        around = _around(words, hashes, at, outside=1 if bitmap is not None else 2) if len(at) else np.zeros((0, _WIDTH), np.uint64)
        counts.append(words.counts)
        lists.append(_marked(row, mark, at - words.rows[row], around, len(words.counts)))
    return (np.concatenate(counts), pa.concat_arrays(lists)) if counts else (np.zeros(0, np.int64), pa.array([], _MARK_TYPE))


def scan(texts: DataFrame, key: str, lengths: list[int], bitmap: bytes | None = None) -> DataFrame:
    """``key``, n_words and marks (hash, position, surrounding words) of each text."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def scanned(batches):
        bits = None if shared.value is None else np.unpackbits(np.frombuffer(shared.value, np.uint8), bitorder="little").astype(bool)
        for batch in batches:
            counts, marks = _scan(batch.column(1), lengths, bits)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), marks], [key, "n_words", "marks"])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(scanned, f"{key} long, n_words long, marks {_MARKS}")


def _bitmap(marks: DataFrame) -> bytes:
    """The marks' places in a bitmap; Spark gathers them in 64-bit words, so the driver gets no more than the bitmap."""
    bit = F.col("mark").bitwiseAND(BITMAP_BITS - 1)
    words = marks.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(mark & 63))")).alias("bits")).toArrow()
    out = np.zeros(BITMAP_BITS // 64, "<i8")
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.tobytes()


def _extend(hits: DataFrame) -> DataFrame:
    """Grow each hit over equal words to both sides; keep those that reach ``SPAN`` words or the whole item."""

    def extended(batches):
        for batch in batches:
            doc, item = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u8").reshape(-1, _WIDTH) for c in ("around", "item_around"))
            equal = doc == item
            left = np.logical_and.accumulate(equal[:, _BEFORE - 1 :: -1], 1).sum(1)
            right = np.logical_and.accumulate(equal[:, _BEFORE:], 1).sum(1)
            at = batch.column("at").to_numpy()
            keep = left + right >= np.minimum(batch.column("item_words").to_numpy(), SPAN)
            spans = [pa.array(at - left), pa.array(at + right)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), *spans], ["doc_id", "item_id", "first", "end"]).filter(pa.array(keep))

    return hits.mapInArrow(extended, "doc_id long, item_id long, first long, end long")


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit (words inside a shared span) and items (ids of the items it shares one with).

    ``docs``: doc_id, text; ``benchmark``: item_id, text.  A null or empty text
    has no words and hits nothing.  Rows that share a doc_id each get a row,
    with the hits of all of them.  An item without an id still marks words.
    """
    short = scan(benchmark, "item_id", []).filter(f"n_words BETWEEN 1 AND {SPAN - 1}").select("n_words").distinct()
    lengths = sorted(r.n_words for r in short.collect())
    items = scan(benchmark, "item_id", lengths).select("item_id", F.col("n_words").alias("item_words"), F.inline("marks"))
    items = items.withColumnsRenamed({"around": "item_around", "at": "item_at"}).checkpoint()
    found = scan(docs, "doc_id", lengths, _bitmap(items.select("mark"))).checkpoint()
    hits = found.filter(F.size("marks") > 0).select("doc_id", F.inline("marks")).join(items, "mark")
    spans = _extend(hits.select("doc_id", "at", "around", "item_id", "item_words", "item_around"))
    per_doc = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans"), F.collect_set("item_id").alias("items"))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    union = F.aggregate(
        "spans",
        start,
        lambda done, span: F.struct(
            (done["hit"] + F.greatest(span["end"] - F.greatest(span["first"], done["end"]), F.lit(0))).alias("hit"), F.greatest(done["end"], span["end"]).alias("end")
        ),
    )
    per_doc = per_doc.select(F.col("doc_id").alias("id"), union["hit"].alias("n_hit"), "items")
    joined = found.select("doc_id", "n_words").join(per_doc, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<long>")).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``overlaps`` with counts and a digest of the items, and whether a twentieth of the words or more are hit."""
    items = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document of ``documents`` repeats items of ``benchmark``."""
    return contamination(text_table(spark, folder, "documents"), text_table(spark, folder, "benchmark"))
