"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of characters.  The distinct
blocks are sorted and numbered, so that equal blocks, and only those, share an
integer name.  Adjacent names are then paired and the distinct pairs numbered
in the same way, again and again, until one name is left for each text.  Two
texts are equal exactly when they end on the same level with the same name.

Only distinct blocks travel whole, after a combine inside each task.  The
places where a block occurs find its name through a 128-bit fingerprint; a
numbering is accepted only if no two different blocks share one, and is
repeated with other fingerprints otherwise, so a collision never merges texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import ascii_lower, packed, same_text, stored, text_key

BLOCK_CHARACTERS = 8192

Fingerprint = Callable[[Column, int], tuple[Column, Column]]


def wide_fingerprint(block: Column, attempt: int) -> tuple[Column, Column]:
    """Two 64-bit hashes of a block, from seeds that differ with each attempt."""
    return F.xxhash64(F.lit(2 * attempt), block), F.xxhash64(F.lit(2 * attempt + 1), block)


def _numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Add an integer ``name`` to rows that are distinct already, by sorted position."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(texts: DataFrame, block_characters: int, fingerprint: Fingerprint) -> DataFrame:
    """One row per block of each text: doc_id, key, position, blocks, text_sha256, name."""
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_characters}}}"), F.lit(0))
    whole = F.length("text") <= block_characters
    cut = texts.withColumn("pieces", F.when(whole, F.array("text")).otherwise(pieces))
    attempt = 0
    while True:
        first, second = fingerprint(F.col("block"), attempt)
        contents = cut.select(F.explode("pieces").alias("block")).select(
            first.alias("f1"), second.alias("f2"), "block"
        )
        names = stored(_numbered(contents.distinct(), ["block"]).select("f1", "f2", "name"), "block-names")
        if names.count() == names.select("f1", "f2").distinct().count():
            break
        attempt += 1
    places = cut.select(
        "doc_id",
        "key",
        F.sha2("text", 256).alias("text_sha256"),
        F.size("pieces").alias("blocks"),
        F.posexplode("pieces").alias("position", "block"),
    ).select(
        "doc_id",
        "key",
        "position",
        "blocks",
        F.when(F.col("position") == 0, F.col("text_sha256")).alias("text_sha256"),
        first.alias("f1"),
        second.alias("f2"),
    )
    return stored(places.join(names, ["f1", "f2"]).drop("f1", "f2"), "named-blocks")


def _paired(symbols: DataFrame, level: int) -> DataFrame:
    """Name adjacent pairs: half as many symbols for each text."""
    even = F.col("position") % 2 == 0
    pairs = stored(
        symbols.groupBy("doc_id", "key", F.floor(F.col("position") / 2).cast("int").alias("position")).agg(
            F.max("blocks").alias("blocks"),
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
        ),
        f"pairs-{level}",
    )
    names = stored(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), f"pair-names-{level}")
    return stored(
        pairs.join(names, ["left", "right"]).select(
            "doc_id", "key", "position", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), "name"
        ),
        f"symbols-{level}",
    )


def exact_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_characters: int = BLOCK_CHARACTERS,
    fingerprint: Fingerprint = wide_fingerprint,
) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept``, ``text_sha256`` of the normalised text
    and ``key`` (see :func:`~channelscope.llm.common.text_key`).  A null text
    counts as empty, and empty texts are equal to each other.  A null id sorts
    below every other id; a group of null ids only keeps a null ``keep_id``.
    Repeated rows are all marked kept if their id is the one that stays; use
    :func:`drop_exact_copies` to be left with a single one.  Other columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).alias("doc_id"),
        text_key(F.col(text_column)).alias("key"),
        ascii_lower(F.coalesce(F.col(text_column), F.lit(""))).alias("text"),
    )
    blocks = _named_blocks(texts, block_characters, fingerprint)
    longest = blocks.agg(F.max("blocks")).first()[0] or 0
    symbols = blocks.select("doc_id", "key", "position", "blocks", "name")
    ended, level = [], 0
    while True:
        whole = symbols.filter("blocks = 1").select("doc_id", "key", F.lit(level).alias("level"), "name")
        ended.append(whole.distinct() if level == 0 else whole)
        if longest <= 1:
            break
        level, longest = level + 1, (longest + 1) // 2
        symbols = _paired(symbols.filter("blocks > 1"), level)
    identities = ended[0]
    for more in ended[1:]:
        identities = identities.unionByName(more)
    rows = blocks.filter("position = 0").select("doc_id", "key", "text_sha256").alias("r")
    i = identities.alias("i")
    same = F.col("r.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("r.key") == F.col("i.key"))
    named = stored(rows.join(i, same).select("r.*", "i.level", "i.name"), "identities")
    groups = stored(
        named.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "groups",
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of equal texts, the one with the largest id, with all its columns.

    If several rows share that id and the exact text, any one of them stays.
    """
    groups = stored(exact_groups(documents, id_column, text_column), "exact-groups")
    marked = packed(documents, id_column, text_column)

    def keys(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("doc_id").alias("_id"), F.col("key").alias("_other"))

    dropped = keys(groups.filter(~F.col("kept"))).distinct()
    kept_copies = groups.filter(F.col("kept") & (F.col("group_size") > 1))
    repeated = keys(kept_copies.groupBy("doc_id", "key").count().filter("count > 1"))
    stay = marked.join(dropped, same_text(marked, dropped), "left_anti")
    # Rows that land twice are rare; only they pay for a shuffle of whole rows.
    if repeated.isEmpty():
        return stay.select("row.*")
    once = stay.join(repeated, same_text(stay, repeated), "left_anti")
    again = stay.join(repeated, same_text(stay, repeated), "left_semi").dropDuplicates(["id", "key"])
    return once.unionByName(again).select("row.*")
