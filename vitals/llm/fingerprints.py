"""Document fingerprints from content-defined chunks.

A gear hash over the last 16 bytes decides where a text is cut, so an insertion
moves no cut further on: texts that share passages share chunks, wherever the
passages stand.  Cutting is normalised: cuts are rarer before a chunk has its
usual size and more frequent after it, which keeps sizes close together.  A
fingerprint is the set of chunk digests with the chunks' lengths, and the
length of common chunks measures how much of one text another contains.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.llm import text_arrays as ta
from vitals.llm.tables import text_table

#: Bytes of a chunk: least, usual, most.  Only a text's last chunk may be shorter.
LEAST, USUAL, MOST = 16, 48, 160
#: One byte in so many ends a chunk, before and after the usual size.
RARE, FREQUENT = 64, 16

_WINDOW = 16
_GEAR = np.random.default_rng(20250806).integers(0, 1 << 16, 256, dtype=np.uint16)
_GEAR[0] = 0


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte: a 16-bit hash of it and the 15 before it, built from runs of 2, 4, 8 and 16 bytes."""
    total, have = _GEAR[data], 1
    while have < _WINDOW:
        longer = total.copy()
        longer[have:] += total[:-have] << np.uint16(have)
        total, have = longer, 2 * have
    return total


def _cuts(first: int, end: int, rare: list[int], frequent: list[int]) -> Iterator[int]:
    """Ends of the chunks of one text, given the places where a chunk may end."""
    while first < end:
        cut = min(first + MOST, end)
        usual = min(first + USUAL, end)
        at = bisect_left(rare, first + LEAST)
        if at < len(rare) and rare[at] < usual:
            cut = rare[at]
        else:
            at = bisect_left(frequent, max(usual, first + LEAST))
            if at < len(frequent):
                cut = min(cut, frequent[at])
        yield cut
        first = cut


def fingerprints(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, its distinct chunks in order: 32 bits of digest, then 8 bits of length."""
    gap = bytes(_WINDOW)
    data = np.frombuffer(gap.join(texts) + gap, np.uint8)
    hashes = gear_hashes(data)
    rare, frequent = ((np.flatnonzero(hashes < (1 << 16) // n) + 1).tolist() for n in (RARE, FREQUENT))
    starts, ends, rows, first = [], [], [0], 0
    for text in texts:
        cuts = list(_cuts(first, first + len(text), rare, frequent))
        starts += [first, *cuts[:-1]] if cuts else []
        ends += cuts
        rows.append(len(ends))
        first += len(text) + _WINDOW
    starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
    chunks = (ta.hash_spans(data, starts, ends) >> np.uint64(32) << np.uint64(8)) | (ends - starts).astype(np.uint64)
    return [np.unique(chunks[a:b]) for a, b in zip(rows, rows[1:])]


def as_text(fingerprint: np.ndarray) -> str:
    """Ten hexadecimal digits for each chunk."""
    return fingerprint.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """Share of one text's chunks, by length, that the other has too; an empty text is like an empty one only."""
    size = lambda chunks: int((chunks & np.uint64(0xFF)).sum())
    if not len(one):
        return float(not len(other))
    return size(np.intersect1d(one, other, assume_unique=True)) / size(one)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text (null: empty) as text."""
    return pa.array([as_text(f) for f in fingerprints([(t or "").encode() for t in texts.to_pylist()])], pa.string())


def with_successors(docs: DataFrame) -> DataFrame:
    """Rows run, borrowed, doc_id, text, dealt out so that tasks stream documents by descending doc_id.

    Ids are cut into runs at their quantiles.  The first document of a run also
    ends the run before it (``borrowed``), and the first of all ends the last
    run: every document's successor follows it in its own run, texts are
    shuffled once, and no task sees all documents.  Equal ids follow by text;
    null ids come last.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(2**63))).alias("key"))
    runs = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.agg(F.percentile_approx("key", [k / runs for k in range(1, runs)], 10 * runs).alias("cuts")).first().cuts
    cuts = np.unique(np.array(cuts or [], np.int64))
    run_of = lambda keys: len(cuts) - np.searchsorted(cuts, keys.to_numpy())

    @F.arrow_udf(T.IntegerType())
    def run(keys: pa.Array) -> pa.Array:
        return pa.array(run_of(keys), pa.int32())

    firsts = sorted(map(tuple, keyed.groupBy(run("key")).agg(F.max("key")).collect()))
    lent_to = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def places(keys: pa.Array) -> pa.Array:
        """The document's run and, for a lent one, -1 minus the run that borrows it."""
        return pa.array([[r, -1 - lent_to[k]] if k in lent_to else [r] for k, r in zip(keys.to_pylist(), run_of(keys))], pa.list_(pa.int32()))

    placed = keyed.withColumn("place", F.explode(places("key"))).withColumn("borrowed", F.col("place") < 0)
    placed = placed.withColumn("run", F.when(F.col("borrowed"), -1 - F.col("place")).otherwise(F.col("place")))
    ordered = placed.repartition("run").sortWithinPartitions("run", "borrowed", F.desc("key"), "text")
    return ordered.select("run", "borrowed", "doc_id", "text")


_LIKENESS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(docs: list[tuple]) -> pa.RecordBatch:
    """Results for all but the last of some documents (doc_id, text) in a row."""
    texts = [text for _, text in docs]
    edited = [(a[: len(a) - len(a) // 2] + b[: len(a) // 2]).encode() for a, b in zip(texts, texts[1:])]
    own, changed = fingerprints([t.encode() for t in texts]), fingerprints(edited)
    columns = [
        pa.array([doc for doc, _ in docs[:-1]], pa.int64()),
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(e).hexdigest() for e in edited]),
        pa.array([as_text(f) for f in own[:-1]]),
        pa.array([as_text(f) for f in changed]),
        pa.array([containment(a, b) for a, b in zip(own, changed)], pa.float64()),
        pa.array([containment(a, b) for a, b in zip(own, own[1:])], pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _LIKENESS.split(", ")])


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints follow a large edit: each document against a copy whose second half comes from its successor.

    The successor is the next document by descending doc_id, after the last
    the first.  Returns both fingerprints, the share of the document that the
    edited copy still contains, and the share that the successor contains.
    Null and empty texts have an empty fingerprint.
    """

    def compared(batches):
        waiting, size, run, ended = [], 0, None, False
        for batch in batches:
            for this, borrowed, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                if this != run:
                    waiting, size, run, ended = [], 0, this, False
                if ended:
                    continue
                waiting.append((doc, text))
                size += len(text)
                if len(waiting) > 1 and (borrowed or size > ta.SLICE_BYTES):
                    yield _compared(waiting)
                    waiting, size = waiting[-1:], len(text)
                ended = borrowed

    return with_successors(docs).mapInArrow(compared, _LIKENESS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited copies."""
    return edit_likeness(text_table(spark, folder, "documents"))
