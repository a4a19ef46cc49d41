"""Prepare a training corpus: from raw documents to a deduplicated, clean, weighted mix.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps,
with all their columns; the last returns each document as often as the mix
takes it.  ``run`` chains them over ``<root>/documents.parquet`` and stores the
result of every stage below the shared checkpoint folder, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelscope.llm import decontamination, exact_dedup, language_id, mixing, near_dedup
from channelscope.llm.common import packed, read_table, same_text, stored, text_key


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language can be told; texts without letters go."""
    model = language_id.train_language_model(docs)
    if not model.languages:
        # Without a labelled text to learn from, any text with a letter may be in some language.
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    keyed = docs.select(docs["doc_id"].alias("_id"), text_key(docs["text"]).alias("_other"), "text")
    found = language_id.identify_languages(keyed, model, keep=("_id", "_other"))
    rejected = stored(
        found.filter(found["lang_pred"] == language_id.UNDETERMINED).select("_id", "_other").distinct(), "no-language"
    )
    rows = packed(docs)
    return rows.join(rejected, same_text(rows, rejected), "left_anti").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share of words, repeating documents where needed."""
    return mixing.mix(docs)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", weighted_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
