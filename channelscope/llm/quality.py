"""Quality rules learned by gradient-boosted trees over statistics of documents.

Each document becomes a few numbers: how long it is and how much of it is
symbols, capitals, repeated lines or repeated words.  Trees learn from labelled
documents which values mark poor ones.  For some statistics the direction is
known beforehand, and the trees keep to it: more repetition or more symbols never
raise a score.  The fitted trees lie flat in arrays, so that a task scores a
whole batch with a few array lookups per level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import labelled_texts

#: Labelled documents used for training, at most: those whose ids hash lowest.
TRAINING_DOCUMENTS = 20_000
TREES, DEPTH, RATE, BINS = 60, 3, 0.2, 64
#: Keeps a leaf from trusting few documents.
RIDGE = 5.0
#: Score below which the trees reject a document.
KEEP_FROM = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_digits", "n_marks"]
#: What the trees see, and whether a higher value may only raise (1) or lower (-1) the score.
FEATURES = {
    "words": 0,
    "characters per word": 0,
    "symbols per word": -1,
    "repeated share of lines": -1,
    "repeated share of words": -1,
    "words per line": 0,
    "distinct share of words": 0,
    "capitals per character": 0,
    "digits per character": 0,
    "punctuation marks per word": 0,
}
_WHITE = b" \t\n\x0b\x0c\r"
_CHARACTERS = [b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?"]


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside runs of ``size`` words that occur more than once in the text, the first time included."""
    runs = list(zip(*(words[i:] for i in range(size))))
    if len(set(runs)) == len(runs):
        return 0
    uses = Counter(runs)
    covered = end = 0
    for start, run in enumerate(runs):
        if uses[run] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def count_text(text: str | None) -> list[int]:
    """The ``COUNTS`` of a whole text; words are split at ASCII white space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    symbols, capitals, digits, marks = (len(raw) - len(raw.translate(None, some)) for some in _CHARACTERS)
    characters = len(text or "") - len(raw) + len(raw.translate(None, _WHITE))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = len(lines) - len(set(lines))
    return [len(words), characters, symbols, repeated, repeated_words(words), len(lines), len(set(words)), capitals, digits, marks]


def features(counts: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per row of ``COUNTS``."""
    words, characters, symbols, repeated, again, lines, distinct, capitals, digits, marks = counts.T.astype(np.float64)
    some, lines_or_1, long = np.maximum(words, 1), np.maximum(lines, 1), np.maximum(characters, 1)
    shares = [symbols / some, repeated / lines_or_1, again / some, words / lines_or_1, distinct / some]
    return np.stack([words, characters / some, *shares, capitals / long, digits / long, marks / some], axis=1)


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth; the children of node ``k`` are ``2k + 1`` and ``2k + 2``."""

    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # trees x inner nodes; greater values go right
    value: np.ndarray  # trees x leaves
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 of each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(x: np.ndarray, good: np.ndarray, weight: np.ndarray, directions: list[int]) -> Trees:
    """Boosted trees for the chance that a row is ``good``; ``weight`` counts equal rows.

    Each level is split by weighing sums per node, feature and bin.  A split on
    a feature with a direction must obey it, and both sides keep to their side of
    the middle value further down, so that the whole tree obeys it.
    """
    share = np.clip(np.average(good, weights=weight) if len(x) else 1.0, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner = (1 << DEPTH) - 1
    if not len(x) or good.all() or not good.any():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    columns, direction = x.shape[1], np.array(directions)[None, :, None]
    limits = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T
    bins = np.stack([np.searchsorted(edges, values, "left") for edges, values in zip(limits, x.T)], axis=1)
    total = np.full(len(x), start)
    feature, limit, leaves = [], [], []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        pull, bend = weight * (good - chance), weight * chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        chosen, cuts = [], []
        for level in range(DEPTH):
            nodes = 1 << level
            place = ((node[:, None] * columns + np.arange(columns)) * BINS + bins).ravel()
            sums = [np.bincount(place, np.repeat(w, columns), nodes * columns * BINS).reshape(nodes, columns, BINS) for w in (pull, bend)]
            left = [s.cumsum(axis=2)[:, :, :-1] for s in sums]
            right = [s.sum(axis=2, keepdims=True) - part for s, part in zip(sums, left)]
            bounds = low[:, None, None], high[:, None, None]
            values = [np.clip(p / (b + RIDGE), *bounds) for p, b in (left, right)]
            gain = sum(2 * v * p - v * v * (b + RIDGE) for v, (p, b) in zip(values, (left, right)))
            gain = np.where((direction * (values[1] - values[0]) < 0) | (left[1] < 1) | (right[1] < 1), -np.inf, gain)
            best = gain.reshape(nodes, -1).argmax(axis=1)
            at, column, cut = np.arange(nodes), best // (BINS - 1), best % (BINS - 1)
            splits = np.isfinite(gain[at, column, cut])
            cut_value = np.where(splits, limits[column, cut], np.inf)
            middle = np.where(splits, (values[0][at, column, cut] + values[1][at, column, cut]) / 2, 0)
            way = np.where(splits, np.array(directions)[column], 0)
            low_high = [
                (np.where(way < 0, np.maximum(low, middle), low), np.where(way > 0, np.minimum(high, middle), high)),
                (np.where(way > 0, np.maximum(low, middle), low), np.where(way < 0, np.minimum(high, middle), high)),
            ]
            low, high = (np.stack([side[k] for side in low_high], axis=1).ravel() for k in (0, 1))
            node = 2 * node + (x[np.arange(len(x)), column[node]] > cut_value[node])
            chosen.append(column)
            cuts.append(cut_value)
        value = RATE * np.clip(np.bincount(node, pull, inner + 1) / (np.bincount(node, bend, inner + 1) + RIDGE), low, high)
        total += value[node]
        feature.append(np.concatenate(chosen))
        limit.append(np.concatenate(cuts))
        leaves.append(value)
    return Trees(np.array(feature), np.array(limit), np.array(leaves), start)


def _counted(texts: pa.Array) -> np.ndarray:
    return np.array([count_text(text.as_py()) for text in texts], np.int64).reshape(-1, len(COUNTS))


def train_quality_model(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Trees:
    """Fit on ``text`` of ``documents`` and ``quality`` (1 good, 0 poor) of ``labels``, which share ``doc_id``.

    Only statistics of a bounded sample reach the driver, equal ones as one row.
    Without both good and poor documents every text scores the share of good ones,
    and without any label all count as good.
    """
    texts = labelled_texts(documents, labels, "quality", training_documents)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(_counted(batch.column(0)).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(1), counts], names=["quality", "counts"])

    rows = texts.mapInArrow(counted, "quality int, counts array<long>").groupBy("quality", "counts").count()
    return _fit(rows.orderBy("quality", "counts").toPandas())


def _fit(sample: pd.DataFrame) -> Trees:
    counts = np.array(sample["counts"].tolist(), np.int64).reshape(-1, len(COUNTS))
    return fit_trees(features(counts), sample["quality"].to_numpy() == 1, sample["count"].to_numpy(float), list(FEATURES.values()))


def judge_quality(documents: DataFrame, model: Trees, keep_from: float = KEEP_FROM) -> DataFrame:
    """Statistics and verdict for the whole text of every document, null texts as empty ones.

    Returns ``doc_id``, the first five ``COUNTS``, ``base_failed`` (fewer than
    ``MIN_WORDS`` words, or more than half of them repeated), ``score`` and
    ``kept``: the trees' verdict, false for documents that fail the plain rules.
    """
    rows = documents.select("doc_id", "text")
    named = COUNTS[:5]
    schema = rows.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in named], F.lit(0.0).alias("score")).schema

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counted(batch.column(1))
            columns = [batch.column(0), *map(pa.array, counts.T[: len(named)]), pa.array(model.scores(features(counts)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *named, "score"])

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    found = rows.mapInArrow(judged, schema).withColumn("base_failed", failed)
    return found.select("doc_id", *named, "base_failed", "score", (~F.col("base_failed") & (F.col("score") >= keep_from)).alias("kept"))
