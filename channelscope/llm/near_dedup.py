"""Near-duplicate detection: SimHash fingerprints met in the middle by ball hashing.

Two fingerprints that differ in at most 2r bits share a value that lies within
r bits of both.  So every fingerprint emits all values within half the radius,
a shuffle brings together those that emitted the same value, and whatever meets
is linked.

A ball of radius 2 in 64 bits has 2,081 values, far too many for each document
of a large corpus, most of which have no near copy.  A sieve therefore runs
first, by the same principle on part of the bits: the bits are dealt into three
parts, and of four differing bits one part holds at least two, so on the other
two parts the fingerprints differ in two bits at most, and balls of radius 1
(44 values) meet.  A fingerprint that meets nobody there has no link at all.
Where just two meet, the pair is compared directly.  Where more meet, up to
``TOGETHER``, they are compared in place, and only what connects them is passed
on.  The members of still larger crowds emit full balls.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.common import packed, same_text, stored, text_key
from channelscope.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
POINTS_PER_TASK = 20_000
#: Fingerprints compared with one another in one place, at most.
TOGETHER = 256
_SLICE = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is set
    if more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _SLICE):
        part = words[start : start + _SLICE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big", signed=True)


def fingerprints(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id``, ``key`` and ``simhash`` (long) of every document, from its whole text."""
    rows = documents.select(
        F.col(id_column).alias("doc_id"), text_key(F.col(text_column)).alias("key"), F.col(text_column).alias("text")
    )
    schema = rows.drop("text").withColumn("simhash", F.lit(0).cast("long")).schema

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values, pa.int64())], names=["doc_id", "key", "simhash"]
            )

    return rows.mapInArrow(hashed, schema)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ball(bits: list[int], radius: int) -> list[int]:
    """Masks of all ways to flip up to ``radius`` of the given bits."""
    return [_signed(sum(1 << b for b in flipped)) for r in range(radius + 1) for flipped in combinations(bits, r)]


def _emitted(points: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """``simhash`` and each value ``key`` it emits: keep some bits, flip others."""
    # One text literal that the optimizer folds into a constant array: thousands of single literals plan slowly.
    keep, flip = (F.split(F.lit(",".join(map(str, part))), ",").cast("array<bigint>") for part in zip(*masks))
    return points.select("simhash", F.explode(F.arrays_zip(keep.alias("keep"), flip.alias("flip"))).alias("m")).select(
        "simhash", F.col("simhash").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("key")
    )


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _sieve(max_distance: int) -> list[tuple[int, int]]:
    """Masks for the sieve: leave out one third of the bits, flip up to half of what can differ in the rest."""
    thirds = [list(range(part, BITS, 3)) for part in range(3)]
    rest = max_distance - -(-max_distance // 3)
    masks = []
    for left_out in thirds:
        others = [b for b in range(BITS) if b not in left_out]
        keep = _signed(sum(1 << b for b in others))
        masks += [(keep, flip) for flip in ball(others, -(-rest // 2))]
    return masks


def _connecting(values: np.ndarray, max_distance: int) -> np.ndarray:
    """For each value the first one that it reaches through steps of up to ``max_distance`` bits."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_distance
    first = np.arange(len(values))
    while True:
        nearer = np.where(near, first[None, :], len(values)).min(axis=1)
        if np.array_equal(nearer, first):
            return values[first]
        first = nearer


def _links_within(groups: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect what is near in each row's ``members``: fewer than members, however many pairs are near."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [np.zeros((2, 0), np.uint64)]
            for members in batch.column(0):
                values = members.values.to_numpy().view(np.uint64)
                pair = np.stack([_connecting(values, max_distance), values])
                ends.append(pair[:, pair[0] != pair[1]])
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.hstack(ends).view(np.int64))], names=["a", "b"])

    return groups.select("members").mapInArrow(linked, "a long, b long")


def near_links(points: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``simhash`` values within ``max_distance`` bits.

    The links are not all near pairs, but their components are those of all near
    pairs.  ``max_distance`` must be even, for only then is everything that meets
    within half of it near enough.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    # Each value becomes many rows, so a small table is dealt out first.
    points = points.repartition(1 + points.count() // POINTS_PER_TASK)
    same = Window.partitionBy("key")
    # Counting in place keeps what meets without sending the emitted values a second time.
    emitted = _emitted(points, _sieve(max_distance)).withColumn("n", F.count(F.lit(1)).over(same))
    met = stored(emitted.filter("n > 1"), "sieve")
    pairs = met.filter("n = 2").groupBy("key").agg(F.min("simhash").alias("a"), F.max("simhash").alias("b"))
    pairs = pairs.select("a", "b").distinct().filter(_distance("a", "b") <= max_distance)
    groups = met.filter((F.col("n") > 2) & (F.col("n") <= TOGETHER)).groupBy("key").agg(F.sort_array(F.collect_list("simhash")).alias("members"))
    # Near copies meet under many keys: equal groups are compared once.
    within = _links_within(groups.select("members").distinct(), max_distance).distinct()
    crowd = stored(met.filter(F.col("n") > TOGETHER).select("simhash").distinct(), "crowd")
    crowd = crowd.repartition(1 + crowd.count() // (POINTS_PER_TASK // 10))
    full = [(-1, flip) for flip in ball(list(range(BITS)), max_distance // 2)]
    # No more values than one ball holds can emit the same one, so these windows are bounded.
    stars = _emitted(crowd, full).select(F.min("simhash").over(same).alias("a"), F.col("simhash").alias("b"))
    return pairs.union(within).union(stars.filter("a <> b").distinct())


def near_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (smallest id of the group), ``component_size`` (rows) and
    ``key``.  Null and empty texts have the fingerprint 0, which links like any
    other.  Null ids are passed over when the smallest is chosen.
    """
    prints = stored(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    points = stored(
        prints.groupBy("simhash").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("rows")), "points"
    )
    links = stored(near_links(points.select("simhash"), max_distance), "near-links")
    placed = stored(
        points.join(connected_components(links), F.col("simhash") == F.col("node"), "left").select(
            "simhash", "low", "rows", F.coalesce("root", "simhash").alias("root")
        ),
        "placed",
    )
    roots = stored(
        placed.groupBy("root").agg(F.min("low").alias("component_id"), F.sum("rows").alias("component_size")), "roots"
    )
    groups = stored(placed.join(roots, "root").select("simhash", "component_id", "component_size"), "near-groups")
    return prints.join(groups, "simhash").select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
        "key",
    )


def drop_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near copies, with all its columns."""
    groups = near_groups(documents, id_column, text_column)
    dropped = stored(
        groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("_id"), F.col("key").alias("_other"))
        .distinct(),
        "near-copies",
    )
    rows = packed(documents, id_column, text_column)
    return rows.join(dropped, same_text(rows, dropped), "left_anti").select("row.*")
