"""Toxicity by a support vector machine over a gapped-subsequence string kernel.

Two words are alike if they share subsequences of three characters, each
weighted down by the gaps in it, so an insult stays recognisable with characters
inserted or an ending changed.  Landmark words span the kernel's space (Nystroem
approximation), and a linear SVM is fitted there on the words of labelled texts.
Its decision is a weighted sum of kernels with the landmarks, which folds into a
single table of subsequence weights: scoring a text is one pass over it.  A text
is as toxic as its worst word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
LANDMARKS = 256
TRAINING_WORDS = 20_000
DECAY = 0.6
#: Labelled texts used for training, about: a larger set is sampled by a hash of the text.
TRAINING_TEXTS = 5_000
#: Distances between the characters of a subsequence: neighbours, or one character in between.
GAPS = [(a, b) for a in (1, 2) for b in (1, 2)]
#: Weight of a use in a clean text against one in a toxic text, at equal numbers of texts.
CLEAN_WEIGHT = 4.0
RIDGE = 0.03
NEWTON_STEPS = 15
#: Words looked at together, and word values that a task remembers at most.
_SLICE = 20_000
TEXTS_TOGETHER = 200
_REMEMBERED = 500_000


#: Signs between letters, however many: they hide a word but do not change it.
_INSIDE = re.compile(r"(?<=\w)[^\w\s]++(?=\w)")


def words_of(text: str | None) -> set[str]:
    """Distinct lower-cased words; signs inside words go, and letters spelled out singly are joined."""
    plain = " ".join(_INSIDE.sub("", (text or "").lower()).split())
    return set(re.sub(r" (?<=\b\w )(?=\w\b)", "", plain).split(" ")) - {""}


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: where a subsequence inside one word starts, its bucket and its weight."""
    word = np.cumsum(codes == 32, dtype=np.int32)
    first, second, third = (codes * np.uint32(m) for m in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35))
    for a, b in GAPS:
        size = len(codes) - a - b
        if size <= 0:
            continue
        starts = np.nonzero(word[:size] == word[a + b :])[0]
        mixed = first[starts] + second[starts + a] + third[starts + a + b]
        yield word[starts] - 1, (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1), DECAY ** (a + b - 2)


def _codes(words: str) -> np.ndarray:
    return np.frombuffer(words.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    table: np.ndarray
    offset: float
    slope: float
    shift: float

    def decisions(self, texts: Iterable[set[str]], known: dict[str, float]) -> list[float]:
        """Largest decision value of any word of each text; ``known`` keeps the values of words met before."""
        texts = list(texts)
        new = sorted(w for w in set().union(*texts) if w not in known)
        for start in range(0, len(new), _SLICE):
            part = new[start : start + _SLICE]
            value, square = np.zeros(len(part)), np.full(len(part), 1e-9)
            for word, bucket, weight in _subsequences(_codes("".join(f" {w}" for w in part))):
                value += weight * np.bincount(word, self.table[bucket], len(part))
                square += weight * weight * np.bincount(word, minlength=len(part))
            known.update(zip(part, (value / np.sqrt(square)).tolist()))
        return [max(map(known.__getitem__, words), default=0.0) + self.offset for words in texts]

    def scores(self, decisions: list[float]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.array(decisions) + self.shift, -30, 30)))


def _spread(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, bucket and weight of every subsequence, in word order, weights scaled to length 1 per word."""
    parts = [(w, b, np.full(len(w), d)) for w, b, d in _subsequences(_codes("".join(f" {w}" for w in words)))]
    word, bucket, weight = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(word, kind="stable")
    word, bucket, weight = word[order], bucket[order], weight[order]
    return word, bucket, weight / np.sqrt(np.bincount(word, weight**2, len(words)))[word]


def _kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark, whose subsequence weights are the columns of ``landmarks``."""
    values = np.zeros((len(words), landmarks.shape[1]), np.float32)
    for start in range(0, len(words), 500):
        word, bucket, weight = _spread(words[start : start + 500])
        present, first = np.unique(word, return_index=True)
        values[start + present] = np.add.reduceat(landmarks[bucket] * weight[:, None].astype(np.float32), first)
    return values


def _fit_svm(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Weights and offset (last) that minimise squared hinge loss, by Newton steps.

    A row stands for all uses of a word: ``toxic`` and ``clean`` weigh its uses in either kind of text.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(NEWTON_STEPS):
        value = x @ w
        pull, push = toxic * (value < 1), clean * (value > -1)
        hessian = (x * (pull + push)[:, None]).T @ x + RIDGE * np.eye(len(w))
        new = np.linalg.solve(hessian, x.T @ (pull - push))
        if np.allclose(new, w, atol=1e-4):
            break
        w = new
    return w


def train_toxicity_model(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on ``text`` and ``toxic`` (0 or 1) of a bounded sample; rows without a label are ignored.

    With no toxic or no clean text to learn from, every text scores the share of toxic ones.
    """
    known = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    size = max(known.count(), 1)
    chosen = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1_000_000)) < training_texts * 1_000_000 // size

    def worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(words_of(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.string())), batch.column(1)], names=["words", "toxic"])

    # Copies are chosen together, so each group of them comes to the driver as one row.
    sample = known.filter(chosen).mapInArrow(worded, "words array<string>, toxic int")
    return _fit(sample.groupBy("words", "toxic").agg(F.count(F.lit(1)).alias("n")).orderBy("words", "toxic").toPandas())


def _fit(sample: pd.DataFrame) -> ToxicityModel:
    """The model from texts given as their distinct ``words``, ``toxic`` and the number ``n`` of such texts."""
    toxic, copies = sample["toxic"].to_numpy() == 1, sample["n"].to_numpy()
    if not len(sample) or toxic.all() or not toxic.any():
        share = np.clip(np.average(toxic, weights=copies) if len(sample) else 0.0, 1e-3, 1 - 1e-3)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    inside, outside = Counter(), Counter()
    for words, is_toxic, n in zip(sample["words"], toxic, copies.tolist()):
        uses = inside if is_toxic else outside
        for word in words:
            uses[word] += n
    ratio = copies[toxic].sum() / copies[~toxic].sum()
    # How much more often a word stands in toxic texts than its use elsewhere explains.
    excess = {w: (n - ratio * outside[w]) / np.sqrt(n + ratio * outside[w] + 1) for w, n in inside.items()}
    ranked = sorted(excess, key=lambda w: (-excess[w], w))
    common = [w for w, _ in outside.most_common(TRAINING_WORDS // 3)]
    others = sorted(outside)[:: max(1, 3 * len(outside) // TRAINING_WORDS)]
    words = sorted(set(ranked[: TRAINING_WORDS // 3] + common + others))
    chosen_words = ranked[: LANDMARKS * 3 // 4] + common[: LANDMARKS // 4]
    base = np.zeros((BUCKETS, len(chosen_words)), np.float32)
    word, bucket, weight = _spread(chosen_words)
    np.add.at(base, (bucket, word), weight)
    values, vectors = np.linalg.eigh(base.T @ base)
    half = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    w = _fit_svm(
        _kernel(words, base) @ half,
        np.array([inside[w] for w in words], float),
        np.array([outside[w] for w in words], float) * ratio * CLEAN_WEIGHT,
    )
    model = ToxicityModel((base @ (half @ w[:-1])).astype(np.float32), float(w[-1]), 1.0, 0.0)
    decisions = np.array(model.decisions(map(set, sample["words"]), {}))
    return ToxicityModel(model.table, model.offset, *_calibrated(decisions, toxic, copies))


def _calibrated(decisions: np.ndarray, toxic: np.ndarray, copies: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through decision values, by Newton steps."""
    x, w = np.stack([decisions, np.ones(len(decisions))], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (copies * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (copies * (toxic - p)) - 1e-2 * w)
    return max(float(w[0]), 0.0), float(w[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``score`` from 0 to 1 for the whole text of every row, beside the columns in ``keep``.

    Null and empty texts get the score of a text without any telling word.
    """
    rows = documents.select(*keep, F.col(text_column).alias("_text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            texts = batch.column(len(keep))
            decisions: list[float] = []
            for start in range(0, len(texts), TEXTS_TOGETHER):
                part = texts.slice(start, TEXTS_TOGETHER)
                decisions += model.decisions((words_of(t.as_py()) for t in part), known)
                if len(known) > _REMEMBERED:
                    known.clear()
            scores = pa.array(model.scores(decisions), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], scores], names=[*keep, "score"])

    return rows.mapInArrow(scored, rows.drop("_text").withColumn("score", F.lit(0.0)).schema)
