"""Helpers shared by the corpus operators: reading tables, stored steps, row keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.session import configure, work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What counts as white space between words: the space and the controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus, ``<root>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Lets Spark remove the shuffle files of a query as soon as it has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` and read it back; what was shuffled on the way leaves the disks at once."""
    spark = frame.sparkSession
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` below the cluster's shared checkpoint folder and read it back.

    This cuts the lineage, fixes values such as generated ids for good, and
    gives later joins the true size of the table.  The files stay until the
    checkpoint folder is cleaned, because the returned frame reads them.
    """
    return _written(frame, work_dir(frame.sparkSession, purpose))


@contextmanager
def stored_meanwhile(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a large step that nothing reads after the ``with`` block: its files go then."""
    spark = frame.sparkSession
    path = work_dir(spark, purpose)
    try:
        yield _written(frame, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` documents with a 0 or 1 there: those whose ids hash lowest.

    Both tables have ``doc_id``.  The sample is drawn from the labels alone, so
    its bounded number of ids goes to the texts and no text is moved.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias(label)).filter(F.col(label).isin(0, 1))
    sample = known.orderBy(F.xxhash64("_id"), "_id", label).limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", label)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    # Where every character is one byte, the much faster general function does the same.
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_key(text: Column) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def packed(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Whole rows in ``row`` beside their ``id`` and ``key``, so that no column name can clash."""
    return documents.select(
        F.struct(*[documents[f"`{name}`"] for name in documents.columns]).alias("row"),
        documents[id_column].alias("id"),
        text_key(documents[text_column]).alias("key"),
    )


def same_text(rows: DataFrame, found: DataFrame) -> Column:
    """Joins :func:`packed` rows to the ids and keys in ``_id`` and ``_other``."""
    return rows["id"].eqNullSafe(found["_id"]) & (rows["key"] == found["_other"])
