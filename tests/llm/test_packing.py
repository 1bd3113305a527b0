"""Chunked tokenizing equals the tokenizer's own; packing uses every piece once. Texts are made up for the tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vitals.llm import packing

TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
PIECES = ["<|endoftext|>", "a", "'s", "  ", " ", "\n", "\t", "\xa0", " ", "\x85", "\x1c", "é", "漢字", "12", "!!", " The", "\r\n", "ß.", "　x"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=4))
def test_chunked_ids_equal_the_tokenizer(texts):
    got = [np.frombuffer(b, "<u4").tolist() for b in packing._encoder(packing.read_ranks())(pa.array(texts, pa.string()))]
    assert got == [TOKENIZER.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=30))
def test_plan_uses_every_piece_once(histogram):
    counts = np.array([histogram.get(n, 0) for n in range(65)])
    used = np.zeros(65, int)
    for lengths, repeats in packing.plan_sequences(counts):
        assert sum(lengths) <= 64 and repeats > 0
        np.add.at(used, lengths, repeats)
    assert (used == counts).all()


def test_plan_is_tight():
    counts = np.bincount(np.random.default_rng(1).integers(1, 2048, 50_000), minlength=2049)
    sequences = sum(r for _, r in packing.plan_sequences(counts))
    assert sequences <= 1.005 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_short_pieces_fill_sequences():
    size = lambda counts: sum(r for _, r in packing.plan_sequences(counts))
    assert size(np.bincount([100] * 1000, minlength=2049)) == 50
    counts = np.bincount(np.random.default_rng(2).integers(1, 200, 50_000), minlength=2049)
    assert size(counts) <= 1.001 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_packed_pieces_lie_without_gaps(spark):
    rows = [(i, "word " * (i % 9)) for i in range(300)] + [(7, "dup"), (7, "dup"), (8, None), (9, ""), (None, "long text " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text AS ids")
    packed = packing.pack(packing.pieces(docs, packing.read_ranks(), keep_ids=True))
    got = packed.collect()
    places, texts = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        places[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
        texts[r.doc_id].append((r.piece, r.start, r.length))
    for parts in places.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= packing.CAPACITY
    assert len(got) == len(rows) - 1 + len(texts[None])
    assert [n for _, _, n in sorted(texts[None])][1:] == [packing.CAPACITY] * (len(texts[None]) - 1)
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert whole == {k: b"".join(p[2] for p in parts) for k, parts in places.items()}
    assert packing.pack(packing.pieces(docs.limit(0), packing.read_ranks())).count() == 0
