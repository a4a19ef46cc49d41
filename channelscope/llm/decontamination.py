"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a benchmark question
that was asked again with other values keeps its template.  Windows of five
template words are hashed and joined with those of the benchmark.  Where an item
and a document share windows on one diagonal (the same shift between their
positions), the values in the placeholders must correspond: one value of the
item always stands for one value of the document, and different names stay
different.  A document holds an item if
such diagonals cover at least 0.8 of the item's windows.

A capital at the start of a sentence does not tell a name from a common word,
and a copy in other case shows no names at all.  Templates therefore come in
three forms: names inside sentences are placeholders, every capitalised word is
one, or none is.  A window counts as covered if it matches in any form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import packed, same_text, stored, text_key

WINDOW_WORDS = 5
LEAST_COVERAGE = 0.8
#: Benchmark windows that are sent to every executor; a larger benchmark is joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
#: Words of measure that count as a unit after a number.
UNITS = (
    "mm cm m km g kg mg t ml l s ms min h kmh mph kw kwh w v hz inch inches foot feet yard yards mile miles "
    "ounce ounces pound pounds gallon gallons second seconds minute minutes hour hours day days week weeks month "
    "months year years meter meters metre metres gram grams liter liters litre litres euro euros dollar dollars "
    "cent cents percent degree degrees"
).split()

# A name is a capitalised word inside a sentence; a number and its unit are one token.
_NAME = r"(?<=[\p{Ll}\p{N},;]\x20)(?=\p{Lu})"
_NUMBER = r"\p{N}+(?:[.,]\p{N}+)*+"
_TOKEN = rf"\x01?[\p{{L}}\p{{M}}]+|{_NUMBER}(?:\x20?(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{M}}]))?"
NAME, NUMBER, MEASURE = 1, 2, 3


def _template(text: Column) -> Column:
    """``raw`` tokens of a text and, for each form, ``symbols`` for them: the placeholder's type or a hash of the word.

    The value is wrapped in an array of one, so that lambdas can take it as an argument.
    """
    marked = F.regexp_replace(F.translate(text, "\x01", " "), _NAME, "\x01")

    def typed(token: Column) -> Column:
        first, last = F.left(token, F.lit(1)), F.right(token, F.lit(1))
        return (
            F.when(first == "\x01", F.lit(NAME))
            .when(first.between("0", "9"), F.when(last.between("0", "9"), F.lit(NUMBER)).otherwise(F.lit(MEASURE)))
            .otherwise(F.xxhash64(F.lower(token)))
        )

    def forms(t: Column) -> Column:
        def capitalised(symbol: Column, at: Column) -> Column:
            first = F.left(F.get(t["raw"], at), F.lit(1))
            return F.when(first != F.lower(first), F.lit(NAME)).otherwise(symbol)

        def literal(symbol: Column, at: Column) -> Column:
            return F.when(symbol == NAME, F.xxhash64(F.lower(F.substr(F.get(t["raw"], at), F.lit(2))))).otherwise(symbol)

        symbols = t["symbols"]
        return F.struct(
            t["raw"].alias("raw"), F.array(symbols, F.transform(symbols, capitalised), F.transform(symbols, literal)).alias("forms")
        )

    tokens = F.array(F.regexp_extract_all(marked, F.lit(_TOKEN), F.lit(0)))
    typed_tokens = F.transform(tokens, lambda t: F.struct(t.alias("raw"), F.transform(t, typed).alias("symbols")))
    return F.transform(typed_tokens, forms)


def _starts(tokens: Column, length: int) -> Column:
    """Where the windows of a text begin; a text shorter than a window has one."""
    last = F.greatest(F.size(tokens) - length, F.lit(0))
    return F.when(F.size(tokens) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _hash(symbols: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(symbols, start + i) for i in range(length)])


def _hashes(text: Column, lengths: list[int]) -> Column:
    """Hashes of the windows of a text in all forms that differ."""

    def of_form(symbols: Column) -> Column:
        def of_length(length: int) -> Column:
            return F.transform(_starts(symbols, length), lambda start: _hash(symbols, start, length))

        return F.concat(*[of_length(length) for length in lengths])

    # As a lambda's argument the template is computed once, not again for each window.
    return F.flatten(F.flatten(F.transform(_template(text), lambda t: F.transform(F.array_distinct(t["forms"]), of_form))))


def _windows(text: Column, lengths: list[int]) -> Column:
    """Each window that has a real word, in each form, with its place and the values of its placeholders.

    Windows of fewer words than usual need two real words, as one is in too many texts to tell anything.
    """

    def of_length(symbols: Column, form: Column, raw: Column, length: int) -> Column:
        def window(start: Column) -> Column:
            inside = [F.get(symbols, start + i) for i in range(length)]
            value = [F.translate(F.lower(F.get(raw, start + i)), "\x01", "") for i in range(length)]
            held = [F.when(s.between(NAME, MEASURE), v) for s, v in zip(inside, value)]
            worded = [~F.coalesce(s, F.lit(NAME)).between(NAME, MEASURE) for s in inside]
            held += [F.lit(None).cast("string")] * (WINDOW_WORDS - length)
            parts = [form.alias("form"), start.alias("at"), F.least(F.size(raw), F.lit(length)).alias("words")]
            parts += [_hash(symbols, start, length).alias("window"), F.array(*held).alias("slots")]
            real = sum((w.cast("int") for w in worded), F.lit(0))
            return F.when(real >= (1 if length == WINDOW_WORDS else 2), F.struct(*parts))

        return F.transform(_starts(raw, length), window)

    def of_form(symbols: Column, form: Column, raw: Column) -> Column:
        return F.concat(*[of_length(symbols, form, raw, length) for length in lengths])

    placed = F.transform(_template(text), lambda t: F.flatten(F.transform(t["forms"], lambda s, form: of_form(s, form, t["raw"]))))
    return F.filter(F.flatten(placed), lambda w: w.isNotNull())


def _corresponds(slots: Column) -> Column:
    """Whether distinct pairs of values, ``a`` of the item and ``b`` of the document, map each ``a`` to one ``b`` and names one to one.

    Different numbers may become equal when a question is asked with other ones.
    """

    def different(pairs: Column, side: str) -> Column:
        return F.size(F.array_distinct(F.transform(pairs, lambda s: s[side])))

    names = F.filter(slots, lambda s: s["a"].rlike(r"^\p{L}"))
    return (different(slots, "a") == F.size(slots)) & (different(names, "b") == F.size(names))


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    least_coverage: float = LEAST_COVERAGE,
) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``coverage``, ``verbatim`` and ``key``.

    One row per document text and item found; clean documents have none.
    ``verbatim`` tells whether all placeholders hold the item's own values.
    Windows of placeholders alone prove nothing and are left out, so an item
    made of nothing else is never found; nor are empty and null texts.  An item
    of fewer than five words is found inside longer documents if two of them are
    real words, and otherwise where it is the whole document.
    """
    items = stored(
        benchmark.select(F.col(item_column).alias("item_id"), F.explode(_windows(F.col("text"), [WINDOW_WORDS])).alias("w"))
        .select("item_id", "w.form", "w.words", F.col("w.at").alias("item_at"), "w.window", F.col("w.slots").alias("item_slots"))
        .distinct(),
        "benchmark-windows",
    )
    windows, words = items.agg(F.count(F.lit(1)), F.collect_set("words")).first()
    lengths = sorted({WINDOW_WORDS, *words} - {1})
    wanted, items = items.select("window").distinct(), items.drop("words")
    if windows <= BROADCAST_WINDOWS:
        wanted, items = F.broadcast(wanted), F.broadcast(items)
    texts = documents.select(
        F.col(id_column).alias("doc_id"), text_key(F.col(text_column)).alias("key"), F.col(text_column).alias("text")
    )
    # Few documents share any window; only those are looked at again with their values.
    sharing = stored(
        texts.select("doc_id", "key", F.explode(_hashes(F.col("text"), lengths)).alias("window"))
        .join(wanted, "window", "left_semi")
        .select(F.col("doc_id").alias("_id"), F.col("key").alias("_other"))
        .distinct(),
        "documents-sharing-windows",
    )
    again = texts.join(sharing, texts["doc_id"].eqNullSafe(sharing["_id"]) & (texts["key"] == sharing["_other"]), "left_semi")
    shared = (
        again.select("doc_id", "key", F.explode(_windows(F.col("text"), lengths)).alias("w"))
        .select("doc_id", "key", "w.*")
        .join(items, ["form", "window"])
        .withColumn("shift", F.col("at") - F.col("item_at"))
    )
    slots = F.filter(
        F.transform(F.arrays_zip("item_slots", "slots"), lambda z: F.struct(z["item_slots"].alias("a"), z["slots"].alias("b"))),
        lambda z: z["a"].isNotNull(),
    )
    diagonals = (
        shared.select("doc_id", "key", "item_id", "form", "shift", "item_at", F.explode_outer(slots).alias("slot"))
        .groupBy("doc_id", "key", "item_id", "form", "shift")
        .agg(
            F.collect_set("item_at").alias("covered"),
            F.collect_set("slot").alias("slots"),
        )
        .withColumn("changed", F.exists("slots", lambda s: s["a"] != s["b"]))
        .filter(_corresponds(F.col("slots")))
    )
    sizes = items.groupBy(F.col("item_id").alias("_item")).agg(F.count_distinct("item_at").alias("windows"))

    def places(covered: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(covered))))

    # Diagonals with changed values add nothing to a verbatim copy.
    unchanged = places(F.when(~F.col("changed"), F.col("covered")))
    return (
        diagonals.groupBy("doc_id", "key", "item_id")
        .agg(places(F.col("covered")).alias("covered"), unchanged.alias("unchanged"))
        .join(sizes, F.col("item_id").eqNullSafe(F.col("_item")))
        .select("doc_id", "item_id", (F.col("covered") / F.col("windows")).alias("coverage"), (F.col("unchanged") == F.col("covered")).alias("verbatim"), "key")
        .filter(F.col("coverage") >= least_coverage)
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = benchmark_leaks(documents, benchmark)
    found = stored(leaks.select(F.col("doc_id").alias("_id"), F.col("key").alias("_other")).distinct(), "contaminated")
    rows = packed(documents)
    return rows.join(found, same_text(rows, found), "left_anti").select("row.*")
