"""From raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last return
the columns of `documents`, so stages can be run, replaced or resumed one by one; `run`
writes each result to shared storage and starts the next stage from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontamination import similar_windows
from loglens.llm.ngram_join import near_copy_groups
from loglens.llm.packing import pack_documents
from loglens.llm.passage_attention import fit_quality, quality_scores
from loglens.llm.repeated_passages import without_repeated_passages
from loglens.llm.storage import kept, read_table

ACCEPTED_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; without labels, all of them."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("document"), "text")
    return quality_scores(rows, model).where(F.col("score") >= ACCEPTED_QUALITY).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, and all without words.

    Near copies share at least 80 per cent of their five-word runs. Rows that agree in doc_id
    and text are one document.
    """
    groups = near_copy_groups(docs, size=5, similarity=80)
    own = F.when(F.col("group_id").isNull(), F.struct("doc_id", "text_code"))
    chosen = groups.groupBy("group_id", own.alias("own")).agg(F.min(F.struct("doc_id", "text_code")).alias("first")).select("first.*")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_code"))
    left = rows.join(chosen, rows.row_id.eqNullSafe(chosen.doc_id) & (rows.row_code == chosen.text_code), "left_semi")
    return left.dropDuplicates(["row_id", "row_code"]).select("document.*")


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once; n_chars follows the text."""
    cut = without_repeated_passages(docs).select("document.*")
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = similar_windows(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = found.select(F.col("doc_id").alias("leaked"), "text_code").distinct()
    return docs.join(leaks, docs.doc_id.eqNullSafe(leaks.leaked) & (F.xxhash64(docs.text) == leaks.text_code), "left_anti")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near copies", one_of_each_group),
    ("repeated passages", unrepeated_text),
    ("benchmark decontamination", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
