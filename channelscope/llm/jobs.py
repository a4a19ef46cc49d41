"""The corpus jobs: each reads its table below a root folder and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm import (
    decontamination,
    exact_dedup,
    language_id,
    markov_model,
    mixing,
    near_dedup,
    personal_data,
    quality,
    substring_dedup,
    toxicity,
    web_archive,
)
from channelscope.llm.common import labelled_texts, read_table
from channelscope.session import work_dir

#: Score from which a text is called toxic.
TOXIC_SCORE = 0.3


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(_fold(folds) == fold, F.lit(False)).alias("held_out")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for A-Z case, and which one stays."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents")).drop("key")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    return near_dedup.near_groups(read_table(spark, root, "documents")).drop("key")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of those that name one."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang", _held_out(4, 2))
    model = language_id.train_language_model(documents.filter(~F.col("held_out")))
    return language_id.identify_languages(documents, model, keep=("doc_id", "held_out"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with target weights takes of each document."""
    return mixing.mix_report(read_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return decontamination.benchmark_leaks(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    ).drop("key")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    return substring_dedup.remove_repeated_passages(read_table(spark, root, "documents")).drop("kept_text")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", _held_out(4, 2))
    labels = read_table(spark, root, "labels").filter(~_held_out(4, 2))
    taught = labelled_texts(documents, labels, "toxic", toxicity.TRAINING_TEXTS)
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity_model(taught), keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data.personal_data_report(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each document and whether quality rules keep it, learned from the labelled ones."""
    documents = read_table(spark, root, "documents")
    return quality.judge_quality(documents, quality.train_quality_model(documents, read_table(spark, root, "labels")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a model learned from nine tenths of them."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", _held_out(10, 0))
    scored = markov_model.score_texts(documents.withColumn("taught", ~F.col("held_out")), "taught")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read every record back through the index."""
    pages = read_table(spark, root, "pages")
    folder = work_dir(spark, "web-archive")
    captures = web_archive.write_archives(pages, folder)
    index = web_archive.write_index(captures, folder)
    return web_archive.look_up(pages.select("url"), index, folder)
