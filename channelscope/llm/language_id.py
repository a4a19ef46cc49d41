"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over
character trigrams predicts which of the two groups of languages a text belongs
to.  The language whose codeword costs the least loss, each bit weighted by how
well its classifier separates the training texts, is chosen; a close runner-up
flags the text as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: Training texts per language, about; a language with more is sampled by a hash of the text.
TEXTS_PER_LANGUAGE = 4000
#: Trigrams after which more text adds no confidence.
EVIDENCE = 40
AMBIGUOUS_SHARE = 0.4
_SLICE = 1 << 20
#: ASCII characters that are no letters count as a space.
_LETTERS = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hash bucket of each character trigram, word ends included; empty if there is no letter."""
    if not text or not any(c[0].isalpha() for c in re.finditer(r"[^\W\d_]", text)):
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = _LETTERS[np.minimum(codes, 127)]
    codes = np.where(codes < 128, plain, codes)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    return mixed >> np.uint32(16)


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 per language: every way to split a few, well-spread splits of many."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(languages)])
    length = 16 * int(np.ceil(np.log2(languages)))
    drawn = [np.random.default_rng(seed).choice([-1, 1], (languages, length)) for seed in range(30)]
    # A bit that is the same for all languages tells nothing.
    drawn = [c[:, np.abs(c.sum(axis=0)) < languages] for c in drawn]
    return max(drawn, key=lambda c: np.max(np.where(np.eye(languages), -length, c @ c.T)) * -1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits
    trust: np.ndarray  # bits

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, share of belief in it, and whether another comes close."""
        found = trigram_buckets(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        parts = range(0, len(found), _SLICE)
        votes = sum(self.weights[found[i : i + _SLICE]].sum(axis=0, dtype=np.float64) for i in parts)
        margins = votes / len(found) * min(len(found), EVIDENCE)
        loss = np.logaddexp(0, -self.codes * margins) @ self.trust
        belief = np.exp(loss.min() - loss)
        belief /= belief.sum()
        order = np.argsort(-belief, kind="stable")
        return self.languages[order[0]], float(belief[order[0]]), bool(belief[order[1]] >= AMBIGUOUS_SHARE)


def train_language_model(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the bit classifiers on ``text`` and ``lang``; rows without either are ignored."""
    known = labelled.select("lang", "text").filter("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().withColumnRenamed("lang", "_lang")
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("count") < texts_per_language * 1_000_000
    # One short row per language, while the model below holds thousands of numbers for each; texts are not shuffled.
    sample = known.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).filter(share).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(trigram_buckets(text.as_py()), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.nonzero(total)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], names=["lang", "bucket", "n"]
            )

    # At most one row per language and bucket comes to the driver.
    counts = (
        sample.mapInArrow(counted, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(set(counts["lang"]))
    shares = np.full((len(languages), BUCKETS), 0.5)
    place = {lang: k for k, lang in enumerate(languages)}
    np.add.at(shares, (counts["lang"].map(place).to_numpy(int), counts["bucket"].to_numpy(int)), counts["n"].to_numpy())
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.stack([np.log(shares[c > 0].mean(0) / shares[c < 0].mean(0)) for c in codes.T], 1) if codes.size else codes
    trust = np.minimum(np.abs(shares @ weights), 1).min(axis=0) if codes.size else np.zeros(0)
    trust = trust / max(trust.mean(), 1e-9) if codes.size else trust
    return LanguageModel(languages, codes, weights.astype(np.float32), trust)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``lang_pred``, ``score`` and ``ambiguous`` for every row, beside the columns in ``keep``.

    Whole texts are read.  A text that is null or has no letter is ``und`` with
    score 0.  The prediction uses the text alone.
    """
    rows = documents.select(*keep, F.col(text_column).alias("_text"))
    out = documents.select(*keep).withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(False)}
    )

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(len(keep))]
            lang, score, ambiguous = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous, pa.bool_())],
                names=[*keep, "lang_pred", "score", "ambiguous"],
            )

    return rows.mapInArrow(predicted, out.schema)
