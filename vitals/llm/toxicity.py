"""Toxicity classifier: a convolutional network over hashed word embeddings, trained in numpy.

Every word has two embeddings, one looked up by the hash of the word and one by
that of its stem (its first bytes), so that forms of a word seen in training
are known too.  Filters over one, two and
three words pass over the whole text, the strongest answer of each filter is
kept, and a logistic layer weighs them.  The first embedding dimension starts
from how often a bucket's words occur in toxic documents, which lets rare
words count from the first step on.

Scores are shifted so that the threshold that suits all languages together
lies at ``THRESHOLD``; a threshold for each language is kept beside it.  A
document's language never enters its score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.llm import labelled
from vitals.llm import text_arrays as ta
from vitals.llm.tables import text_table

#: Labelled documents that a model is fitted on, at most, and the most words that they have together.
SAMPLE_ROWS = 10_000
SAMPLE_WORDS = 6_000_000
THRESHOLD = 0.7
FOLDS, HELD_OUT = 3, 1

#: Bytes of a stem.
STEM = 6
#: Buckets of words and of stems, embedding dimensions for each, filters for each width.
BUCKETS, DIMENSIONS, FILTERS = 1 << 20, 4, 6
WIDTHS = (1, 2, 3)
_BLOCK = 1 << 15
_WORD = ta.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and its stem as two columns, and each text's first word; words are lower-cased letters."""
    found, counts = [np.zeros((0, 2), np.int32)], [np.zeros(1, np.int64)]
    for _, _, data, offsets in ta.slices(texts):
        data = ta.LOWER[data]
        words = ta.find_words(data, offsets, _WORD)
        ends = (words.ends, np.minimum(words.ends, words.starts + STEM))
        found.append(np.stack([ta.hash_spans(data, words.starts, end) % np.uint64(BUCKETS) for end in ends], 1).astype(np.int32))
        counts.append(words.counts)
    return np.concatenate(found), np.cumsum(np.concatenate(counts))


@dataclass
class Network:
    """Embeddings of words and of stems, filters by width and word, and the last layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def embed(self, words: np.ndarray) -> np.ndarray:
        return np.concatenate([self.embeddings[k][words[:, k]] for k in (0, 1)], 1)

    def answers(self, vectors: np.ndarray) -> np.ndarray:
        """Every filter's answer from each word on; words beyond the end are zero."""
        out = []
        for bank in self.filters:
            answer = vectors @ bank[0]
            for k in range(1, len(bank)):
                answer[: len(vectors) - k] += vectors[k:] @ bank[k]
            out.append(answer)
        return np.concatenate(out, 1)

    def strongest(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The strongest answer of each filter in each text, 0 at least; long texts are taken in blocks."""
        best = np.zeros((len(rows) - 1, len(self.weights)), np.float32)
        for row in range(len(rows) - 1):
            for first in range(rows[row], rows[row + 1], _BLOCK):
                part = words[first : min(first + _BLOCK + WIDTHS[-1] - 1, rows[row + 1])]
                np.maximum(best[row], self.answers(self.embed(part))[:_BLOCK].max(0), out=best[row])
        return best

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.strongest(*word_buckets(texts)) @ self.weights + self.bias).astype(float)))


def _log_odds(buckets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each bucket, how much likelier a toxic document is to hold it; few documents count little."""
    seen = np.zeros((2, BUCKETS))
    for found, label in zip(buckets, labels):
        seen[int(label), np.unique(found)] += 1
    share = (seen + 0.5) / (np.array([[np.sum(labels == 0)], [np.sum(labels == 1)]]) + 1)
    return np.log(share[1] / share[0]) * seen.sum(0) / (seen.sum(0) + 4)


def fit_network(words: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.05, seed: int = 7) -> Network:
    """Train on documents given by ``word_buckets``; gradients reach only the words that answered strongest."""
    r = np.random.default_rng(seed)
    size = 2 * DIMENSIONS
    embeddings = np.zeros((2, BUCKETS, DIMENSIONS), np.float32)
    filters = [r.normal(0, 0.1, (w, size, FILTERS)).astype(np.float32) for w in WIDTHS]
    if 0 < labels.sum() < len(labels):
        for k in (0, 1):
            embeddings[k][:, 0] = _log_odds([w[:, k] for w in words], labels)
    for bank in filters:
        bank[0][[0, DIMENSIONS]] = 0.5
    share = (labels.sum() + 1) / (len(labels) + 2)
    net = Network(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.05, np.float32), float(np.log(share / (1 - share))))
    state = {id(x): np.full(x.shape, 1e-3, np.float32) for x in (*filters, net.weights)}
    moved = np.full(embeddings.shape, 1e-3, np.float32)

    def step(values: np.ndarray, slope: np.ndarray) -> None:
        state[id(values)] += slope**2
        values -= rate * slope / np.sqrt(state[id(values)])

    usable = np.array([k for k, found in enumerate(words) if len(found)], int)
    for _ in range(epochs):
        for chosen in np.array_split(r.permutation(usable), max(1, len(usable) // batch)) if len(usable) else []:
            slopes = [np.zeros_like(bank) for bank in filters]
            best, winners = [], []
            for k in chosen:
                answer = net.answers(net.embed(words[k]))
                at = answer.argmax(0)
                winners.append(at)
                best.append(np.maximum(answer[at, np.arange(answer.shape[1])], 0))
            best = np.array(best)
            error = 1 / (1 + np.exp(-(best @ net.weights + net.bias))) - labels[chosen]
            back = (error[:, None] * net.weights * (best > 0)).astype(np.float32)
            touched, changes = [], []
            for k, at, slope in zip(chosen, winners, back):
                for f in np.flatnonzero(slope):
                    bank, column = divmod(f, FILTERS)
                    for offset in range(min(WIDTHS[bank], len(words[k]) - at[f])):
                        word = words[k][at[f] + offset]
                        vector = np.concatenate([embeddings[0][word[0]], embeddings[1][word[1]]])
                        slopes[bank][offset, :, column] += slope[f] * vector
                        touched.append(word)
                        changes.append(slope[f] * filters[bank][offset, :, column])
            for bank, slope in zip(filters, slopes):
                step(bank, slope / len(chosen))
            step(net.weights, (error @ best / len(chosen)).astype(np.float32))
            net.bias -= rate * float(error.mean())
            if touched:
                touched, changes = np.array(touched), np.array(changes) / len(chosen)
                for k in (0, 1):
                    buckets, change = touched[:, k], changes[:, k * DIMENSIONS : (k + 1) * DIMENSIONS]
                    np.add.at(moved[k], buckets, change**2)
                    np.add.at(embeddings[k], buckets, -rate * change / np.sqrt(moved[k][buckets]))
    return net


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """The logit between two scores that gives the best F1; none without both labels."""
    if not 0 < labels.sum() < len(labels):
        return None
    order = np.argsort(-scores, kind="stable")
    scores, hits = scores[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(labels) + 1) + labels.sum())
    f1[:-1][scores[:-1] == scores[1:]] = 0
    at = int(f1.argmax())
    return float((scores[at] + scores[min(at + 1, len(scores) - 1)]) / 2)


def calibrate(net: Network, words: list[np.ndarray], labels: np.ndarray, langs: list[str | None], least: int = 50) -> Network:
    """Shift scores so that the best common threshold is ``THRESHOLD``; add one for each language with ``least`` documents."""
    rows = np.cumsum([0, *map(len, words)])
    logits = net.strongest(np.concatenate([*words, np.zeros((0, 2), np.int32)]), rows) @ net.weights + net.bias
    common = best_threshold(logits, labels)
    if common is None:
        return net
    shift = float(np.log(THRESHOLD / (1 - THRESHOLD))) - common
    net.bias += shift
    for lang in sorted({x for x in langs if x}):
        own = np.array([x == lang for x in langs])
        found = best_threshold(logits[own], labels[own]) if own.sum() >= least else None
        if found is not None:
            net.thresholds[lang] = float(1 / (1 + np.exp(-(found + shift))))
    return net


def _last_within(sizes: list, words: int) -> int:
    """The rank up to which documents have at most ``words`` words together."""
    total, last = 0, -(1 << 63)
    for row in sizes:
        total += row.words
        if total > words:
            break
        last = row.rank
    return last


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Network:
    """Fit on up to ``rows`` labelled documents outside the held-out fold; a fifth of them only calibrates thresholds.

    They are taken whole, long or short, in the order of a hash until they have ``SAMPLE_WORDS`` words together.
    Repeated rows count as often as they occur; of labels that contradict each other the larger one wins.
    """

    def hashed(batches):
        for batch in batches:
            words, first = word_buckets(batch.column("text"))
            packed = [words[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "label", "lang")), pa.array(packed, pa.binary())], ["doc_id", "label", "lang", "words"])

    sample = labelled.sample(docs, labels, "toxic", labelled.fold(FOLDS) == HELD_OUT, rows).select("doc_id", "label", "lang", "text")
    found = sample.mapInArrow(hashed, "doc_id long, label double, lang string, words binary").checkpoint()
    sizes = found.select("doc_id", F.xxhash64("doc_id").alias("rank"), (F.length("words") / 8).alias("words")).orderBy("rank", "doc_id").collect()
    found = found.filter(F.xxhash64("doc_id") <= _last_within(sizes, SAMPLE_WORDS)).collect()
    found = sorted(found, key=lambda r: (r.doc_id, bytes(r.words)))
    words, known = [np.frombuffer(r.words, np.int32).reshape(-1, 2) for r in found], np.array([r.label for r in found])
    apart = np.arange(len(found)) % 5 == 0
    net = fit_network([w for w, a in zip(words, apart) if not a], known[~apart])
    return calibrate(net, [w for w, a in zip(words, apart) if a], known[apart], [r.lang for r, a in zip(found, apart) if a])


def toxicity_score(docs: DataFrame, net: Network) -> Column:
    """The score of each whole text, from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return score("text")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted, and the threshold of the document's language with its verdict, for every row."""
    net = fit_toxicity(docs, labels)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    own = F.lit(THRESHOLD)
    for name, threshold in net.thresholds.items():
        own = F.when(lang == name, threshold).otherwise(own)
    scored = docs.select("doc_id", (labelled.fold(FOLDS) == HELD_OUT).alias("held_out"), toxicity_score(docs, net).alias("score"), own.alias("language_threshold"))
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "language_threshold",
        (F.col("score") >= F.col("language_threshold")).alias("toxic_for_language"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of ``documents``, as ``labels`` marks it."""
    return score_documents(text_table(spark, folder, "documents"), text_table(spark, folder, "labels"))
