"""Merkle proofs against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loglens.llm.manifest import document_leaf, manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The root, and for each leaf the (left, right) siblings of every level."""
    nodes, under, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [(nodes[k : k + 2], under[k : k + 2]) for k in range(0, len(nodes), 2)]
        for run, members in runs:
            for k, those in enumerate(members):
                for i in those:
                    proofs[i].append((run[:k], run[k + 1 :]))
        nodes, under = [digest(*run) for run, _ in runs], [sum(members, []) for _, members in runs]
    return nodes[0], proofs


def expected(rows, changed):
    """doc_id, leaf, subroot, root, siblings and folded root of every row (doc_id, lang, text)."""
    groups = {}
    for doc_id, lang, text in rows:
        leaf = lambda n: digest(field(doc_id), "-", field(lang), field(n), field(text))
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(7), leaf(8 if doc_id in changed else 7)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for *_, leaf, _ in sorted(groups[lang])]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    for lang, upper in zip(order, above):
        subroot, proofs = trees[lang]
        for (known, doc_id, leaf, found), proof in zip(sorted(groups[lang]), proofs):
            node = found
            for left, right in proof + upper:
                node = digest(*left, node, *right)
            siblings = [s for left, right in proof + upper for s in (*left, *right)]
            yield (doc_id if known else None, leaf, subroot, root, siblings, node)


ROWS = (
    [(i, "en", f"text {i}") for i in range(77)] + [(i, "de", "ü") for i in range(100, 109)] + [(200, None, None), (201, "", ""), (202, "zh", "字")]
    + [(None, "en", "no id"), (None, "en", "none either"), (5, "en", "id again"), (6, "en", "text 6"), (6, "en", "text 6")]
)


@pytest.mark.parametrize("height", [1, 3, 10])
def test_proofs_match_a_plain_tree(spark, height):
    changed = {3, 104, 200}
    documents = spark.createDataFrame([(i, lang, text, 7, "clash") for i, lang, text in ROWS], "doc_id long, lang string, text string, n_chars long, root string")
    documents = documents.withColumn("source", F.lit(None).cast("string")).repartition(5)
    found = F.when(F.col("doc_id").isin(changed), document_leaf(n_chars=F.col("n_chars") + 1))
    proofs = manifest(documents.select("doc_id", "lang", document_leaf().alias("leaf"), found.alias("found")), height).collect()
    key = lambda row: tuple(map(str, row))
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [s[1:] for s in r.proof if s], r.folded_root) for r in proofs]
    assert sorted(got, key=key) == sorted(expected(ROWS, changed), key=key)
    assert {r.doc_id for r in proofs if r.folded_root != r.root} == changed


def test_no_documents_and_a_single_one(spark):
    one = spark.createDataFrame([(1, "en", "leaf", None)], "doc_id long, lang string, leaf string, found string")
    assert [tuple(r) for r in manifest(one).collect()] == [(1, "leaf", "leaf", "leaf", [], "leaf")]
    assert manifest(one.limit(0)).collect() == []
