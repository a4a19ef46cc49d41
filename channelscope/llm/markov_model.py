"""A hidden Markov language model that scores texts.

Words are counted over all training texts.  The most frequent ones are symbols
of the Markov chain's hidden states; all others share one symbol and are told
apart by their counts alone.  Baum-Welch passes train the states: each partition
returns the counts it expects under the current model, and their sums make the
next one.  First passes over a sample find the states, passes over all training
texts settle them.  A text's score is its exact likelihood by the scaled forward
recursion over all its words.

Every text is split into words once and stored as symbols of two bytes, which
all passes read.  Counts of the next frequent words also travel to every task;
words beyond those meet their counts in a join, so the vocabulary may outgrow
any single machine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.common import stored, text_key

STATES = 8
#: Words with emission probabilities of their own (numbered in 16 bits), and words whose counts every task knows.
SYMBOLS = 1 << 15
KNOWN_WORDS = 1 << 17
#: Texts, about, in the sample that finds the states, and the passes over it and over everything.
SAMPLE_TEXTS = 3000
SAMPLE_PASSES = 15
FULL_PASSES = 2
#: Words after which a text is cut for training; scores are never cut.
PIECE_WORDS = 64
ADDED = 0.1
#: The end of a text is a token; no word is empty, so this stands for it.
END = b""
_FLUSH = 300_000


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words and the end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the only column of ``texts``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
            )

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > _FLUSH:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Chain:
    """Start, moves between states, and emissions (symbols x states); the last symbol stands for all other words."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _steps(sequences: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order by falling length, and the symbols at each step of the sequences that last so long."""
    sizes = np.array([len(s) for s in sequences])
    order = np.argsort(-sizes, kind="stable")
    flat, begins = np.concatenate(sequences), np.append(0, np.cumsum(sizes)[:-1])[order]
    lasting = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
    return order, [flat[begins[:n] + t] for t, n in enumerate(lasting)]


def log_likelihoods(chain: Chain, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each sequence of symbols, by the scaled forward recursion."""
    if not sequences:
        return np.zeros(0)
    order, steps = _steps(sequences)
    total, state = np.zeros(len(sequences)), np.tile(chain.start, (len(sequences), 1))
    for t, symbols in enumerate(steps):
        n = len(symbols)
        state = (state[:n] @ chain.moves if t else state) * chain.emits[symbols]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(sequences))
    out[order] = total
    return out


def expected_counts(chain: Chain, pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the pieces: one forward-backward pass."""
    _, steps = _steps(pieces)
    alphas, seen = [], []
    for t, symbols in enumerate(steps):
        before = alphas[-1][: len(symbols)] @ chain.moves if t else chain.start
        alpha, emitted = before * chain.emits[symbols], chain.emits[symbols]
        scale = alpha.sum(axis=1, keepdims=True)
        alphas.append(alpha / scale)
        seen.append(emitted / scale)
    beta, moves = np.ones((len(pieces), len(chain.start))), np.zeros_like(chain.moves)
    beliefs = []
    for t in range(len(steps) - 1, -1, -1):
        n = len(steps[t])
        beliefs.append(alphas[t] * beta[:n])
        if t:
            ahead = seen[t] * beta[:n]
            moves += alphas[t - 1][:n].T @ ahead * chain.moves
            beta[:n] = ahead @ chain.moves.T
    symbols, belief = np.concatenate(steps[::-1]), np.concatenate(beliefs)
    emits = np.stack([np.bincount(symbols, b, len(chain.emits)) for b in belief.T], 1)
    return beliefs[-1].sum(axis=0), moves, emits


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(symbols.as_buffer(), np.uint16) for symbols in column]


def _baum_welch(texts: DataFrame, chain: Chain, prior: np.ndarray) -> Chain:
    """One pass over the only column of ``texts``, their symbols: sum what each partition expects and normalise."""
    states, rest = len(chain.start), len(prior) - 1
    names = [f"s{k}" for k in range(states)]

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((rest + 1, states))
        for batch in batches:
            pieces = [s[i : i + PIECE_WORDS] for s in _sequences(batch.column(0)) for i in range(0, len(s), PIECE_WORDS)]
            for part in range(0, len(pieces), 8000):
                s, m, e = expected_counts(chain, pieces[part : part + 8000])
                start, moves, emits = start + s, moves + m, emits + e
        # Rows below 0 hold the starts and the moves.
        table = np.vstack([start[None], moves, emits]).astype(np.float32)
        used = np.nonzero(table.any(axis=1))[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used - states - 1), *(pa.array(column) for column in table[used].T)], names=["row", *names]
        )

    # One row per symbol comes back, however many texts there are.
    summed = (
        texts.mapInArrow(passed, "row long, " + ", ".join(f"{n} float" for n in names))
        .groupBy("row")
        .agg(*[F.sum(n).alias(n) for n in names])
        .toPandas()
    )
    table = np.zeros((states + 1 + rest + 1, states))
    table[summed["row"].to_numpy() + states + 1] = summed[names].to_numpy()
    start, moves, emits = table[0] + 0.1, table[1 : states + 1] + 0.1, table[states + 1 :] + 10 * prior[:, None]
    return Chain(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def score_texts(
    documents: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text", states: int = STATES
) -> DataFrame:
    """Score every text with a model learned from the rows where the column ``training`` is true.

    Returns one row per input row: ``doc_id``, ``training``, ``n_tokens`` (the
    end included), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word counts) and ``score``
    (under the Markov model).  Null texts count as empty: an end and no word.
    Without training rows every token is unknown.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        text_key(F.col(text_column)).alias("key"),
        F.coalesce(F.col(training), F.lit(False)).alias("training"),
        F.col(text_column).alias("text"),
    )
    counts = stored(count_words(rows.filter("training").select("text")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toPandas()
    known = {bytes(w): int(n) for w, n in zip(top["word"], top["n"])}
    places = {w: k for k, w in enumerate(dict.fromkeys([END, *known]))}
    far, rest = len(places), min(len(places), SYMBOLS)
    uses = np.array([*(known.get(w, 0) for w in places), 0])
    in_symbols = int(uses[:rest].sum())
    base_size = total + ADDED * (distinct + 1)
    rest_size = max(total - in_symbols, 0) + ADDED * (max(distinct - rest, 0) + 1)
    worth_here = np.append(np.log10(uses[:-1] + ADDED), 0.0)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, key long, training boolean, n_tokens long, n_known long, base double, inner double, symbols binary, word binary, uses long"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with its symbols and what is known here, and one per text and word whose count is not."""
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, sums, others = batch.slice(first, 500), [], []
                for row, text in enumerate(part.column(3)):
                    words = tokens(text.as_py())
                    at = np.fromiter(map(places.get, words, repeat(far)), np.int64, len(words))
                    worth, outside = worth_here[at], at >= rest
                    here = len(at)
                    if outside.any():
                        away = np.nonzero(at == far)[0].tolist()
                        here -= len(away)
                        others += [(row, w, n) for w, n in Counter(words[i] for i in away).items()]
                    inner = int(outside.sum()) - len(at) + here
                    sums.append(
                        (
                            len(words),
                            int(np.count_nonzero(uses[at])),
                            worth.sum() - here * np.log10(base_size),
                            worth[outside].sum() - inner * np.log10(rest_size),
                            np.minimum(at, rest).astype(np.uint16).tobytes(),
                        )
                    )
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:3],
                        *(pa.array(c, k) for c, k in zip(zip(*sums), kinds)),
                        pa.nulls(len(part), pa.binary()),
                        pa.nulls(len(part), pa.int64()),
                    ],
                    schema=out_schema(batch),
                )
                if others:
                    row, words, times = zip(*others)
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(c.take(pa.array(row)) for c in part.columns[:3]),
                            *(pa.nulls(len(row), k) for k in kinds),
                            pa.array(words, pa.binary()),
                            pa.array(times, pa.int64()),
                        ],
                        schema=out_schema(batch),
                    )

    def out_schema(batch: pa.RecordBatch) -> pa.Schema:
        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "inner": pa.float64()}
        kinds |= {"symbols": pa.binary(), "word": pa.binary(), "uses": pa.int64()}
        return pa.schema([*list(batch.schema)[:3], *(pa.field(*k) for k in kinds.items())])

    parts = stored(rows.mapInArrow(encoded, fields), "encoded-texts")
    whole = parts.filter("word is null").drop("word", "uses")

    prior = np.array([*(uses[:rest] + ADDED), total - in_symbols + ADDED * (distinct - rest + 1)])
    prior = np.maximum(prior, ADDED) / np.maximum(prior, ADDED).sum()
    emits = prior[:, None] * np.random.default_rng(0).uniform(0.5, 1.5, (rest + 1, states))
    chain = Chain(
        np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emits / emits.sum(axis=0)
    )
    taught = whole.filter("training")
    chosen = F.pmod("key", F.lit(1_000_000)) < SAMPLE_TEXTS * 1_000_000 // max(taught.count(), 1)
    sample = stored(taught.filter(chosen).select("symbols").repartition(8), "model-sample")
    for texts, passes in ((sample, SAMPLE_PASSES), (taught.select("symbols"), FULL_PASSES)):
        for _ in range(passes if total else 0):
            chain = _baum_welch(texts, chain, prior)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = pa.array(log_likelihoods(chain, _sequences(batch.column("symbols"))))
            score = pc.add(batch.column("inner"), likely)
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], score], names=[*batch.schema.names[:6], "score"])

    whole = whole.mapInArrow(scored, whole.drop("inner", "symbols").withColumn("score", F.lit(0.0)).schema)
    worth = F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED))
    others = (
        parts.filter("word is not null")
        .select("doc_id", "key", "word", "uses")
        .join(counts, "word", "left")
        .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_other"))
        .agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("uses")).otherwise(0)).alias("more_known"),
            F.sum(F.col("uses") * (worth - F.lit(float(np.log10(base_size))))).alias("more_base"),
            F.sum(F.col("uses") * (worth - F.lit(float(np.log10(rest_size))))).alias("more_score"),
        )
    )
    # Rows that share id and text have summed up each other's words.
    copies = Window.partitionBy("doc_id", "key")
    whole = whole.withColumn("copies", F.count(F.lit(1)).over(copies))
    return whole.join(others, whole["doc_id"].eqNullSafe(F.col("_id")) & (whole["key"] == F.col("_other")), "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.col("more_known") / F.col("copies"), F.lit(0))).cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce(F.col("more_base") / F.col("copies"), F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce(F.col("more_score") / F.col("copies"), F.lit(0.0))).alias("score"),
    )
