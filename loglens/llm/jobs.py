"""Corpus jobs: each applies one operator to a whole stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontamination import benchmark_leaks
from loglens.llm.ngram_join import near_copy_groups
from loglens.llm.packing import pack_documents
from loglens.llm.passage_attention import fit_quality, quality_scores
from loglens.llm.pieces import decode_ids, encode_texts
from loglens.llm.quality_rules import rule_verdicts
from loglens.llm.repeated_passages import without_repeated_passages
from loglens.llm.sharding import balanced_shards
from loglens.llm.storage import fold, kept, read_table
from loglens.llm.token_totals import GROUP, TokenTotals
from loglens.llm.tokens import token_counts
from loglens.llm.toxic_spans import fit_toxicity, toxicity_scores
from loglens.llm.whitening import whiten
from loglens.sources.sinks import run_dir

ACCEPTED_SCORE = 0.3


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size."""
    return balanced_shards(read_table(spark, data_dir, "documents"), 24)


def document_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents by source, language and tokenizer, kept through a history of changes.

    All documents arrive, a tenth of them in an earlier version with half the tokens, which is
    revised later. Another tenth is deleted and comes back. The revisions are sent again, as
    after a failure, and count once.
    """
    counts = kept(token_counts(read_table(spark, data_dir, "documents")), "token-counts")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    revised, deleted = counts.where(part == 0), counts.where(part == 1)
    none, earlier, now = F.lit(None).cast("long"), F.expr("tokens div 2"), F.col("tokens")
    totals = TokenTotals(spark, run_dir(spark, "token-totals"))
    for batch_id, rows, old, new in [
        ("arrivals", counts, none, F.when(part == 0, earlier).otherwise(now)),
        ("revisions", revised, earlier, now),
        ("deletions", deleted, now, none),
        ("revisions", revised, earlier, now),
        ("returns", deleted, none, now),
    ]:
        totals.apply(batch_id, rows.select(*GROUP, old.alias("old_tokens"), new.alias("new_tokens")))
    return totals.totals()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents by voting rules."""
    return rule_verdicts(read_table(spark, data_dir, "documents"))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the others."""
    cut = without_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.expr("filter(split(coalesce(document.text, ''), '[ \\\\x09-\\\\x0D]+'), w -> w <> '')")
    left = cut.select("document.doc_id", "n_removed", words.alias("words"))
    return left.select(
        "doc_id", (F.size("words") + F.col("n_removed")).alias("n_words"), "n_removed",
        F.sha2(F.concat_ws(" ", "words").cast("binary"), 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that are nearly equal by their four-word shingles."""
    return near_copy_groups(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels stays unseen in training."""
    documents, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    scored = quality_scores(documents, fit_quality(documents, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores and spans of all documents; a quarter of the labels stays unseen in training."""
    documents, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 4) == 2
    scored = toxicity_scores(documents, fit_toxicity(documents, labels.where(~held_out)))
    score = F.col("toxicity.score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"), (score >= ACCEPTED_SCORE).cast("int").alias("predicted"), "toxicity.spans")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces each document has, and digests of their ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 16 leading principal components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
