"""Groups of documents whose sets of word n-grams are nearly equal, by vertical partitioning.

All n-grams get one global order, rare ones first as far as a fixed table of counts can
tell. Two sets as similar as asked must share one of their first n-grams in that order, so
only those are indexed, once for each distinct set. The overlap of a candidate pair is
then counted exactly: n-gram codes are cut into fragments, each fragment is compared on
its own, and the partial overlaps are summed per pair.

Members of a group of near copies would make a pair for every two of them. Instead every
set is first compared with the set of its neighbourhood that has the fewest rare n-grams
of its own. Sets that this joins need no more comparing with each other, and the others
are compared with whole classes of sets (of one group, size and place in the order) before
any pair is listed. No link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import Scratch, kept, likely_in, small_batches
from loglens.llm.words import gram_codes, mix, slices, word_codes
from loglens.operators.components import component_labels

GRAM_WORDS = 4
SIMILARITY = 85  # per cent
COUNT_BITS = 18
FRAGMENT_BITS = 3


def shingle_sets(texts: pa.Array, size: int = GRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram codes of every text, ordered by text and code, and the text of each.

    A text of fewer words is one n-gram as a whole; one without words has none.
    """
    codes, offsets = word_codes(texts, lower=True)
    counts = np.diff(offsets)
    grams = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), grams)
    at = np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams) + np.repeat(offsets[:-1], grams)
    found = gram_codes(codes, size)[at]
    for width in range(1, size):
        short = np.flatnonzero(counts == width)
        found = np.append(found, mix(gram_codes(codes, width)[offsets[short]] + np.uint64(width)))
        text = np.append(text, short)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], text[new]


def gram_counts(documents: DataFrame, size: int) -> np.ndarray:
    """How many sets hold n-grams of each of 2^18 hash buckets: a table of fixed size over all documents."""
    kinds = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                table += np.bincount(shingle_sets(part.column("text"), size)[0] >> np.uint64(64 - COUNT_BITS), minlength=len(table))
        full = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(table[full])], schema=kinds)

    table = np.zeros(1 << COUNT_BITS, np.int64)
    totals = documents.select("text").mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = totals.toArrow()
    table[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return table


def _sketches(documents: DataFrame, size: int, similarity: int) -> DataFrame:
    """doc_id, text_code, n_shingles, a code of the whole set, and its first n-grams in the global order."""
    table = gram_counts(documents, size).astype(np.uint64)
    schema = "doc_id long, text_code long, n_shingles long, set_code long, first array<long>"
    kinds = pa.schema([(c, pa.int64()) for c in ("doc_id", "text_code", "n_shingles", "set_code")] + [("first", pa.list_(pa.int64()))])

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, text = shingle_sets(part.column("text"), size)
                n = np.bincount(text, minlength=part.num_rows)
                total = np.concatenate(([0], np.cumsum(mix(codes ^ np.uint64(size)), dtype=np.uint64))).astype(np.uint64)
                ends = np.cumsum(n)
                whole = mix(total[ends] - total[ends - n] + n.astype(np.uint64))
                codes = codes[np.lexsort((codes, table[codes >> np.uint64(64 - COUNT_BITS)], text))]
                prefix = np.where(n > 0, n - (similarity * n + 99) // 100 + 1, 0)
                starts = np.concatenate(([0], np.cumsum(prefix)))
                take = np.arange(starts[-1]) + np.repeat(ends - n - starts[:-1], prefix)
                first = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(codes[take].view(np.int64) >> 20))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("text_code"), pa.array(n), pa.array(whole.view(np.int64)), first], schema=kinds)

    return documents.mapInArrow(sketched, schema)


def _fragments(texts: DataFrame, size: int) -> DataFrame:
    """The n-gram codes of each text's set, cut into fragments of the code range.

    Returns fragment and codes beside the other columns of `texts`, which are all long. The
    fragment holds the first bits of a code, so the next 32 are enough to tell codes apart
    within the two sets of a pair.
    """
    names = [c for c in texts.columns if c != "text"]
    kinds = pa.schema([(c, pa.int64()) for c in names] + [("fragment", pa.int32()), ("codes", pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, text = shingle_sets(part.column("text"), size)
                group = (text << FRAGMENT_BITS) + (codes >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
                first = np.flatnonzero(np.diff(group, prepend=-1))
                short = (codes >> np.uint64(32 - FRAGMENT_BITS)).astype(np.uint32).view(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(codes)), pa.int32()), pa.array(short))
                rows = pa.array(group[first] >> FRAGMENT_BITS)
                fragment = pa.array(group[first] & ((1 << FRAGMENT_BITS) - 1), pa.int32())
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(rows) for c in names), fragment, lists], schema=kinds)

    return texts.mapInArrow(cut, ", ".join(f"{c} long" for c in names) + ", fragment int, codes array<int>")


def _with_texts(rows: DataFrame, side: str, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """`rows` with the text of one document that has the set whose id is in column `side`."""
    wanted = rows.join(nodes.select(F.col("id").alias(side), "sample.*"), side)
    likely = documents.where(likely_in(wanted.select("text_code"))("text_code"))
    return likely.join(wanted, likely.doc_id.eqNullSafe(wanted.doc_id) & (likely.text_code == wanted.text_code)).select(*rows.columns, "text")


def _linked(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs (a, b, with set sizes n_a and n_b) whose summed partial overlaps make them similar enough.

    Texts meet their pairs before they are cut, so the far larger fragments move only once.
    """
    left = _fragments(_with_texts(pairs, "a", nodes, documents), size).withColumnRenamed("codes", "codes_a")
    right = _fragments(_with_texts(pairs.select("b").distinct(), "b", nodes, documents), size).withColumnRenamed("codes", "codes_b")
    partial = left.join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("codes_a", "codes_b")).alias("common"))
    once = partial.groupBy("a", "b", "n_a", "n_b", "fragment").agg(F.max("common").alias("common"))  # repeated rows repeat fragments
    summed = once.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return summed.where(100 * F.col("common") >= similarity * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    """id and label, the smallest id that links reach, for ids with links."""
    edges = links.select(F.col("a").alias("id"), F.col("b").alias("hub")).union(links.select("b", "b"))
    return component_labels(edges, "id", "hub")


def similar_sets(nodes: DataFrame, documents: DataFrame, size: int, similarity: int) -> DataFrame:
    """All links that hold the groups of similar sets together: pairs of ids a and b."""
    scratch = Scratch(nodes.sparkSession)
    indexed = nodes.select("id", F.col("n_shingles").alias("n"), F.posexplode("first").alias("at", "gram"))
    held = indexed.groupBy("gram").agg(F.count("*").alias("sets"), F.min(F.struct("at", "id", "n")).alias("lead")).where("sets > 1")
    held = scratch.kept(held.select("gram", "lead"), "held-grams")
    shared = scratch.kept(indexed.where(likely_in(held.select("gram"))("gram")).join(held, "gram"), "shared-grams")

    enough = lambda n_a, at_a, n_b, at_b: (100 + similarity) * F.least(F.col(n_a) - F.col(at_a), F.col(n_b) - F.col(at_b)) >= similarity * (F.col(n_a) + F.col(n_b))
    votes = shared.where((F.col("id") != F.col("lead.id")) & enough("n", "at", "lead.n", "lead.at")).groupBy("id", "n", "lead.id", "lead.n").agg(F.count("*").alias("votes"))
    votes = votes.toDF("a", "n_a", "b", "n_b", "votes")
    nearest = scratch.kept(votes.groupBy("a", "n_a").agg(F.max_by(F.struct("b", "n_b"), F.struct("votes", -F.col("b"))).alias("hub")).select("a", "n_a", "hub.*"), "hub-pairs")
    near = scratch.kept(_linked(nearest, nodes, documents, size, similarity), "hub-links")

    labelled = shared.drop("lead").join(_components(near), "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = labelled.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("gram")
    open_ = scratch.kept(labelled.join(mixed, "gram"), "open-grams")
    classes = open_.select("gram", "label", "n", "at").distinct()
    x, y = (classes.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("label", "n", "at"))) for side in "ab")
    close = x.join(y, "gram").where((F.col("label_a") < F.col("label_b")) & enough("n_a", "at_a", "n_b", "at_b"))
    for side in "ab":
        members = open_.select("gram", F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("label", "n", "at")))
        close = close.join(members, ["gram", f"label_{side}", f"n_{side}", f"at_{side}"])
    pairs = scratch.kept(close.select("a", "b", "n_a", "n_b").distinct(), "open-pairs")
    links = kept(near.union(_linked(pairs, nodes, documents, size, similarity)), "set-links")
    scratch.clear()
    return links


def near_copy_groups(documents: DataFrame, size: int = GRAM_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of `similarity` per cent or more.

    Words are runs of non-blank characters with A-Z in lower case. Returns doc_id,
    n_shingles, the size of the document's set, component_id, the smallest doc_id that links
    reach, text_code, a hash of the text, and group_id, which tells groups apart whatever their
    doc_ids are. Texts without words link with nothing and have no group_id. Rows that repeat a
    doc_id are documents of their own; a null doc_id is never a component_id unless its whole
    group has none. Other columns are ignored; an empty table gives an empty result.
    """
    small_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
    scratch, nodes_scratch = Scratch(documents.sparkSession), Scratch(documents.sparkSession)
    sketches = scratch.kept(_sketches(texts, size, similarity), "gram-sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_code", "n_shingles").agg(F.min(F.struct("doc_id", "text_code")).alias("sample"), F.min("doc_id").alias("least"), F.first("first").alias("first"))
    nodes = nodes_scratch.kept(sets.withColumn("id", F.monotonically_increasing_id()), "gram-sets")
    rows = kept(sketches.drop("first"), "document-sets")
    scratch.clear()
    labels = nodes.select("id", "set_code", "least").join(_components(similar_sets(nodes, texts, size, similarity)), "id", "left").withColumn("label", F.coalesce("label", "id"))
    least = labels.groupBy("label").agg(F.min("least").alias("component_id"))
    groups = kept(labels.join(least, "label").select("set_code", "component_id", F.col("label").alias("group_id")), "set-groups")
    nodes_scratch.clear()
    found = rows.join(groups, "set_code", "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"), "text_code", "group_id")
