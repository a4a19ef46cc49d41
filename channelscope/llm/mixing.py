"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  How often a document is wanted
rises gently with its length, so that the words of the source meet the target.
The whole part of that number is certain: so many copies are taken.  The rest is
the document's chance of one copy more, which a sample without replacement
decides: documents are ranked by random odds divided by the odds of their
inclusion, and taken from the front until the words are used up.  The random
numbers are hashes of the document, so reruns agree.

The rank at which a source is cut is found from word totals over fixed rank
bins and then within the single bin where the target falls.  What decides about
a document is therefore a handful of numbers per source: no document is sorted
against all others, and none is joined by its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.common import WORD, stored, text_key
from channelscope.operators.keys import keyed_values

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
RANK_BINS = 1 << 14
#: A document twice as long is wanted 2 to this power times as often.
LENGTH_POWER = 0.25


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words from a table of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes.  A target stops at ``most_copies`` times its source;
    the excess is shared again by weight until no target is above.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    ranks = keyed_values(totals, "source", "rank").frame.withColumnRenamed("source", "_source")
    turn = ((F.col("rank") - 1) % len(weights) + 1).cast("int")
    weighted = stored(
        totals.join(ranks, F.col("source").eqNullSafe(F.col("_source"))).select(
            "source",
            "source_size",
            F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"),
            (F.col("source_size") * most_copies).cast("double").alias("most"),
        ),
        "source-weights",
    )
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        above = F.col("weight") * share > F.col("most")
        now, used, free = weighted.agg(
            F.count_if(above),
            F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
        ).first()
        if now == full or not free:
            break
        full, share = now, (total - used) / free
    return weighted.select(
        "source", "source_size", F.least("most", F.col("weight") * F.lit(float(share))).alias("target")
    )


def _appeal(size: Column) -> Column:
    """How often documents of a length are wanted, against others: one value for each doubling of the length."""
    return F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(size, F.lit(1)))) * LENGTH_POWER)


def _wanted(size: Column, most_copies: Column) -> Column:
    """Copies wanted of a document, not rounded; ``pace`` is its source's."""
    return F.least(most_copies.cast("double"), F.col("pace") * _appeal(size))


def _paces(sized: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """``targets`` with ``pace``, the factor at which the wanted copies of a source make up its target.

    Longer documents reach ``most_copies`` first.  With those of some length and
    more at that limit, the others share what is left of the target.
    """
    lengths = sized.groupBy("source", _appeal(F.col("size")).alias("appeal")).agg(F.sum("size").alias("words"))
    joined = lengths.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    longest = Window.partitionBy("_source").orderBy(F.desc("appeal"))
    full = F.coalesce(F.sum("words").over(longest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most_copies
    shared = F.sum(F.col("words") * F.col("appeal")).over(longest.rowsBetween(0, Window.unboundedFollowing))
    paces = joined.select("_source", "appeal", F.when(shared > 0, (F.col("target") - full) / shared).alias("pace"))
    first = paces.filter(F.col("pace") * F.col("appeal") <= most_copies).groupBy(F.col("_source").alias("_paced"))
    found = targets.join(first.agg(F.max_by("pace", "appeal").alias("pace")), F.col("_source").eqNullSafe(F.col("_paced")), "left")
    # Without such a length every document is at the limit, or has no words.
    return found.drop("_paced").withColumn("pace", F.coalesce("pace", F.when(F.col("target") > 0, float(most_copies)).otherwise(0.0)))


def _rank(doc_id: Column, key: Column, part: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped from 0..infinity to 0..1."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = uniform / (1 - uniform) * (1 - part) / part
    return F.when(part > 0, odds / (1 + odds))


def sampling_plan(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """The plan, one row per source, and the sized documents it was made from.

    The plan says at which ``pace`` documents are wanted, up to ``most`` copies,
    and where the ranks for one copy more are cut: below ``edge``, up to ``cut``, and at ``closing``, the one document whose
    size comes closest to the gap that whole documents leave.
    """
    sized = stored(
        documents.select(
            F.col(id_column).alias("doc_id"),
            text_key(F.col(text_column)).alias("key"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
        ),
        "sized-documents",
    )
    targets = source_targets(sized, weights, most_copies).withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    paced = stored(_paces(sized, targets, most_copies).withColumn("most", F.lit(most_copies)), "source-paces")
    certain = sized.join(paced, same).groupBy(F.col("_source").alias("_certain_source")).agg(
        F.sum(F.floor(_wanted(F.col("size"), F.col("most"))) * F.col("size")).alias("certain")
    )
    targets = stored(
        paced.join(certain, F.col("_source").eqNullSafe(F.col("_certain_source")))
        .withColumn("need", F.greatest(F.col("target") - F.col("certain"), F.lit(0.0)))
        .drop("_certain_source", "certain"),
        "source-targets",
    )
    ranked = _ranked(sized.join(targets, same), "doc_id", "key", "size", seed)
    place = F.floor(F.col("rank") * RANK_BINS).cast("int")
    bins = ranked.filter("rank is not null").groupBy("_source", "need", place.alias("bin")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("_source").orderBy("bin"))
    # The first bin that the target ends in; a source whose bins all fit is taken to the end.
    edges = stored(
        bins.withColumn("upto", upto)
        .groupBy("_source")
        .agg(
            F.coalesce(F.min(F.when(F.col("upto") > F.col("need"), F.col("bin"))), F.lit(RANK_BINS)).alias("bin"),
            F.coalesce(F.max(F.when(F.col("upto") <= F.col("need"), F.col("upto"))), F.lit(0)).alias("before"),
        )
        .withColumnRenamed("_source", "_edge_source"),
        "rank-edges",
    )
    edged = ranked.join(edges, F.col("_source").eqNullSafe(F.col("_edge_source")))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("_source").orderBy("rank"))
    cuts = stored(
        edged.filter(place == F.col("bin"))
        .withColumn("running", running)
        .filter("running <= need")
        .groupBy(F.col("_source").alias("_cut_source"))
        .agg(F.max("rank").alias("cut"), F.max("running").alias("used")),
        "rank-cuts",
    )
    cut = edges.join(cuts, F.col("_edge_source").eqNullSafe(F.col("_cut_source")), "left").select(
        F.col("_edge_source"),
        (F.col("bin") / RANK_BINS).alias("edge"),
        F.coalesce("cut", F.lit(-1.0)).alias("cut"),
        F.coalesce("used", "before").alias("used"),
    )
    plan = stored(targets.join(cut, F.col("_source").eqNullSafe(F.col("_edge_source")), "left").drop("_edge_source"), "cuts")
    left_over = (
        _ranked(sized.join(plan, same), "doc_id", "key", "size", seed)
        .filter(F.col("rank").isNotNull() & ~_sampled() & (F.abs(F.col("need") - F.col("used") - F.col("size")) < F.col("need") - F.col("used")))
    )
    closing = left_over.groupBy(F.col("_source").alias("_last_source")).agg(
        F.min_by("rank", F.struct(F.abs(F.col("need") - F.col("used") - F.col("size")), F.col("rank"))).alias("closing")
    )
    plan = plan.join(closing, F.col("_source").eqNullSafe(F.col("_last_source")), "left").drop("_last_source", "used", "need")
    return stored(plan, "sampling-plan"), sized


def _ranked(rows: DataFrame, doc_id: str, key: str, size: str, seed: int) -> DataFrame:
    """Add ``whole``, the copies that are certain, and the document's ``rank`` for one more, null if it has no chance."""
    wanted = _wanted(F.col(size), F.col("most"))
    return rows.withColumn("whole", F.floor(wanted)).withColumn("rank", _rank(F.col(doc_id), F.col(key), wanted - F.floor(wanted), seed))


def _sampled() -> Column:
    return F.coalesce((F.col("rank") < F.col("edge")) | (F.col("rank") <= F.col("cut")), F.lit(False))


def _planned(rows: DataFrame, plan: DataFrame, doc_id: str, key: str, source: str, size: str, seed: int) -> DataFrame:
    """Add the plan's columns and ``copies`` to rows; the plan has one row per source."""
    joined = rows.join(plan, F.col(source).eqNullSafe(F.col("_source")))
    extra = _sampled() | F.coalesce(F.col("rank") == F.col("closing"), F.lit(False))
    return _ranked(joined, doc_id, key, size, seed).withColumn("copies", (F.col("whole") + extra.cast("int")).cast("int"))


def mix_report(documents: DataFrame, seed: int = 1, **options) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    One row per input row; sizes are in words, a null text has none.  Rows that
    share id and text are treated alike.  Columns other than id, text and source
    are ignored.
    """
    plan, sized = sampling_plan(documents, seed=seed, **options)
    return _planned(sized, plan, "doc_id", "key", "source", "size", seed).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def mix(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, numbered in ``copy`` from 1.

    A column of that name in ``documents`` gives way to it.
    """
    plan, _ = sampling_plan(documents, seed=seed)
    names = [name for name in documents.columns if name != "copy"]
    packed = documents.select(
        F.struct(*[documents[n] for n in names]).alias("row"),
        F.col("doc_id").alias("_id"),
        text_key(F.col("text")).alias("_key"),
        F.col("source").alias("_of"),
        word_count(F.col("text")).alias("_words"),
    )
    return (
        _planned(packed, plan, "_id", "_key", "_of", "_words", seed)
        .filter("copies > 0")
        .select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
