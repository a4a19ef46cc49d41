"""Removal of long passages that occur more than once, found by recompression.

Words are compressed in rounds: a run of one symbol becomes a new symbol, then
pairs of neighbours do whose first is a left and whose second a right symbol.
Names and sides are functions of the symbols themselves, so every task gives
equal passages the same symbols without asking the others, except near their
ends, where at most 1, 2 and 4 words are lost in three rounds.  The middle of
two equal windows of words therefore holds the same symbols.  Each stands for
the words from its start to where the window may end, and the smallest such
name is the window's anchor.

An anchor seen once proves its windows unique.  Only windows with a shared
anchor are compared, by a 128-bit hash of all their words.  Inside a run the
symbols depend on its ends, so windows that touch one are always compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import stored, stored_meanwhile, text_key

WINDOW_WORDS = 35
ROUNDS = 3
#: Words lost at either end of equal windows, and the longest symbol, after all rounds.
_MARGIN = (1 << ROUNDS) - 1
_LONGEST = 1 << ROUNDS
#: Windows are compared in so many steps, by their hash, and only one step's share is on the move at a time.
STEPS = 4
#: Anchor of windows that touch a run.
IN_RUN = 0
_NONE = np.uint64(2**64 - 1)
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95))


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Another random-looking number for each number; the inputs are hashes already."""
    values = values * np.uint64(0x9E3779B97F4A7C15 + 2 * salt)
    return values ^ (values >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[: len(values) - width + span], values[width - span :]) if width > span else values


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_numbers(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)


def _window_hash(numbers: np.ndarray, starts: np.ndarray, window: int, base: np.uint64) -> np.ndarray:
    """Hash of the windows of words at the given starts, from running sums."""
    powers = np.full(len(numbers) + 1, base, np.uint64).cumprod()
    terms = _mixed(numbers, int(base) & 255) * powers[:-1]
    sums = np.append(np.uint64(0), terms.cumsum(dtype=np.uint64))
    inverse = np.full(len(numbers) + 1, pow(int(base), -1, 2**64), np.uint64).cumprod()
    return _mixed((sums[starts + window] - sums[starts]) * inverse[starts], 3)


def window_anchors(numbers: np.ndarray, window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of words, and the anchors once for each place they stand at."""
    size = len(numbers)
    if size < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    names, starts, edges = numbers, np.arange(size), np.zeros(size + 1, np.int32)
    for level in range(ROUNDS):
        same = names[1:] == names[:-1]
        if same.any():
            first = np.nonzero(np.append(True, ~same))[0]
            length = np.diff(np.append(first, len(names)))
            ends = np.append(starts[first][1:], size)
            names, starts, runs = names[first], starts[first], length > 1
            names = np.where(runs, _mixed(names + length.astype(np.uint64), 7), names)
            np.add.at(edges, starts[runs], 1)
            np.add.at(edges, ends[runs], -1)
        right = (names * np.uint64(0xC2B2AE3D27D4EB4F + 2 * level)) >> np.uint64(63) == 1
        second = np.append(False, ~right[:-1] & right[1:])
        pair = np.nonzero(second)[0] - 1
        names = names.copy()
        names[pair] = _mixed(names[pair] * np.uint64(3) + _mixed(names[pair + 1], 99), level)
        names, starts = names[~second], starts[~second]
    # A common word says little, so a symbol is named by as many words from its start as every window around it has.
    context = _MARGIN + _LONGEST
    starts = starts[starts <= size - context]
    at = np.full(size, _NONE)
    at[starts] = np.clip(_window_hash(numbers, starts, context, _BASES[0]), 1, _NONE - np.uint64(1))
    at, width = at[_MARGIN : size - _MARGIN - _LONGEST + 1], window - 2 * _MARGIN - _LONGEST + 1
    anchors = _sliding(at, width, np.minimum)
    # A symbol is an anchor if the largest choice of all windows around it is no smaller than itself.
    around = np.concatenate([np.zeros(width - 1, np.uint64), anchors, np.zeros(width - 1, np.uint64)])
    places = at[_sliding(around, width, np.maximum) == at]
    if edges.any():
        touched = np.append(0, np.cumsum(np.cumsum(edges[:-1]) > 0))
        anchors = np.where(touched[window:] > touched[: size - window + 1], np.uint64(IN_RUN), anchors)
        places = np.append(places, np.uint64(IN_RUN))
    return anchors, places


def _of_rows(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One batch of what was found in each row, as 64-bit integers, with the row's first two columns."""
    rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
    values = [np.concatenate([f[k].astype(np.uint64) for f in found] or [np.zeros(0, np.uint64)]) for k in range(len(names))]
    columns = [*(batch.column(c).take(rows) for c in (0, 1)), *(pa.array(v.view(np.int64)) for v in values)]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", *names])


def _single_windows(windows: DataFrame) -> DataFrame:
    """``at_row`` and ``single``: where the windows start that no other window equals."""
    hashes = windows.select("row", F.explode(F.arrays_zip("starts", "h1", "h2")).alias("w")).select("row", "w.*")
    # Copies meet within each task first.  What is left alone says where it stands; few windows are.
    alone = [
        stored(
            hashes.filter(F.pmod("h1", F.lit(STEPS)) == step)
            .groupBy("h1", "h2")
            .agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("at_row"), F.min("starts").alias("start"))
            .filter("n = 1")
            .select("at_row", "start"),
            "single-windows",
        )
        for step in range(STEPS)
    ]
    return reduce(DataFrame.union, alone).groupBy("at_row").agg(F.collect_list("start").alias("single"))


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``key``, ``starts`` and ``single``: windows with a shared anchor, and those that are unique after all.

    ``texts`` has ``doc_id``, ``key`` and ``text``.
    """
    if window < 2 * _MARGIN + 2 * _LONGEST - 1:
        raise ValueError("a window must hold a whole symbol between its margins")
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(2):
                _, places = window_anchors(word_numbers(split_words(text.as_py())), window)
                found.append(np.unique(places, return_counts=True))
            yield _of_rows(batch, found, ["anchor", "uses"])

    with stored_meanwhile(texts.mapInArrow(anchored, f"doc_id {id_type}, key long, anchor long, uses long"), "anchors") as anchors:
        shared = stored(
            anchors.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter((F.col("uses") > 1) | (F.col("anchor") == IN_RUN)).select("anchor"),
            "shared-anchors",
        )
        wanted = stored(
            anchors.join(shared, "anchor")
            .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_other"))
            .agg(F.collect_set("anchor").alias("anchors")),
            "wanted-anchors",
        )
    candidates = texts.join(wanted, texts["doc_id"].eqNullSafe(F.col("_id")) & (texts["key"] == F.col("_other"))).select(
        "doc_id", "key", "text", "anchors"
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, anchors in zip(batch.column(2), batch.column(3)):
                numbers = word_numbers(split_words(text.as_py()))
                known = anchors.values.to_numpy(zero_copy_only=False).view(np.uint64)
                starts = np.nonzero(np.isin(window_anchors(numbers, window)[0], known))[0]
                found.append((starts, *(_window_hash(numbers, starts, window, base) for base in _BASES)))
            lists = [pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32()))]
            lists += [pa.array([f[k].view(np.int64) for f in found], pa.list_(pa.int64())) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], names=["doc_id", "key", "starts", "h1", "h2"])

    numbered = candidates.mapInArrow(
        hashed, f"doc_id {id_type}, key long, starts array<int>, h1 array<long>, h2 array<long>"
    ).withColumn("row", F.monotonically_increasing_id())
    with stored_meanwhile(numbered, "windows") as windows:
        single = _single_windows(windows)
        # Rows that share id and text have the same windows, none of them single.
        return stored(
            windows.select("doc_id", "key", "starts", "row")
            .join(single, F.col("row") == F.col("at_row"), "left")
            .groupBy("doc_id", "key")
            .agg(F.first("starts").alias("starts"), F.first("single").alias("single")),
            "repeated-starts",
        )


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Take every word out that lies in a window of words which also starts anywhere else.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (kept words joined by one space) and ``kept_sha256``.  All
    copies of a passage go, also those within one document and in repeated rows.
    Null texts and those shorter than a window keep all their words.
    """
    texts = documents.select(
        F.col(id_column).alias("doc_id"), text_key(F.col(text_column)).alias("key"), F.col(text_column).alias("text")
    )
    found = repeated_windows(texts, window).withColumnsRenamed({"doc_id": "_id", "key": "_other"})
    joined = texts.join(found, texts["doc_id"].eqNullSafe(found["_id"]) & (texts["key"] == found["_other"]), "left")
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, single in zip(*batch.columns[1:]):
                words = split_words(text.as_py())
                edges = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    first = starts.values.to_numpy(zero_copy_only=False)
                    if single.is_valid:
                        first = np.setdiff1d(first, single.values.to_numpy(zero_copy_only=False))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + window, -1)
                gone = np.cumsum(edges[:-1]) > 0
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            texts_left = [k.decode("utf-8", "surrogatepass") for k in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts_left, pa.string()), pa.array(digests, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    return joined.select("doc_id", "text", "starts", "single").mapInArrow(
        cleaned, f"doc_id {id_type}, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
