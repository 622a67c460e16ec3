"""A Merkle tree over all documents, and each document's proof of membership.

Documents are the leaves of one tree for each language; the roots of these trees are the
leaves of a tree of their own. A node is the SHA-256 of the one or two nodes below it, so the
one root vouches for every field of every document.

Trees are cut into blocks of 1024 neighbouring nodes, and a table holds the nodes of each tenth
level. On the way up, each block is reduced to its root. On the way down, the nodes of a block
are grouped with the one row that lists what stands outside of it on the way to the root. With
both at hand a task reduces the block, joins the two parts of each proof and folds them.
No task sees more than a block, however many documents a language has.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import kept

BLOCK_LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, position long, total long, node string"
OUTER = "tree string, position long, path array<string>, subroot string, root string"


def document_leaf(**changed: Column) -> Column:
    """The leaf of a document: a digest of its fields, each `-` if null, else its number of bytes, `:` and itself.

    `changed` gives other values for some fields.
    """
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized).cast("binary"), 256)


def parent(*nodes: str) -> str:
    """The node above one or two others."""
    return sha256("".join(nodes).encode()).hexdigest()


def block_levels(nodes: list[str], total: int, height: int) -> list[list[str]]:
    """All levels of a block, from its nodes to its root `height` levels up, or less where the tree has its root; `total`: the tree's nodes on the lowest level."""
    levels = [nodes]
    for _ in range(min(height, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([parent(*below[k : k + 2]) for k in range(0, len(below), 2)])
    return levels


def path_within(levels: list[list[str]], at: int) -> list[str]:
    """The sibling of a node and of each node above it in a block: `<` before one to the left, `>` to the right; empty for none."""
    path = []
    for level in levels[:-1]:
        other = at ^ 1
        path.append(("<" if other < at else ">") + level[other] if other < len(level) else "")
        at >>= 1
    return path


def folded(node: str, path: list[str]) -> str:
    """The root that a node and its path lead to."""
    for step in path:
        node = parent(node) if not step else parent(step[1:], node) if step[0] == "<" else parent(node, step[1:])
    return node


def in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` with their gapless position in their tree, by `order`, and the tree's total.

    Nodes are sorted over all tasks; a table of how many nodes of a tree each task has then gives positions.
    """
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = kept(rows.withColumn("at", F.monotonically_increasing_id()), "sorted-nodes")
    part = F.shiftright("at", 33).alias("part")
    runs = rows.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    placed = rows.withColumn("part", part).join(runs, ["tree", "part"])
    return placed.withColumn("position", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _block(height: int) -> Column:
    return F.shiftright("position", height).alias("block")


def levels_up(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Tables of the nodes of every `height`th level, up to one root for each tree."""

    def reduced(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = int(rows.total.iloc[0])
        root = block_levels(rows.sort_values("position").node.tolist(), total, height)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "total": [-(-total >> height)], "node": [root]})

    levels = [leaves.select("tree", "position", "total", "node")]
    while True:
        above = kept(levels[-1].groupBy("tree", _block(height)).applyInPandas(reduced, NODE), "block-roots")
        levels.append(above)
        if not above.where("total > 1").limit(1).count():
            return levels


def outer_paths(levels: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """The path from each node of the lowest of `levels` to the root, given those of the trees' roots."""

    def joined(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        levels = block_levels(nodes.node.tolist(), int(nodes.total.iloc[0]), height)
        top = outer.iloc[0]
        paths = [path_within(levels, k) + list(top.path) for k in range(len(nodes))]
        return pd.DataFrame({"tree": nodes.tree, "position": nodes.position, "path": paths, "subroot": top.subroot, "root": top.root})

    for nodes in reversed(levels[:-1]):
        roots = nodes.groupBy("tree", _block(height)).cogroup(roots.groupBy("tree", "position")).applyInPandas(joined, OUTER)
    return roots


def manifest(leaves: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """Tree roots, proof and folded root of every document.

    `leaves` has doc_id, lang, leaf and found, the leaf as found later (null: as it was).
    Returns doc_id, leaf, subroot (of its language), root, proof (siblings from the leaf to the
    root as in `path_within`) and folded_root, which differs from root where a document changed.

    Languages are ordered by their bytes, with null as the first; documents by doc_id, with null
    first and ties by leaf. Blocks have 2^height nodes; results don't depend on it. Equal rows are leaves each. An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("."), "lang"), F.lit("")).alias("tree")
    rows = kept(leaves.select(tree, "doc_id", F.col("leaf").alias("node"), "found"), "leaves")
    rows = in_order(rows, "doc_id", "node")
    levels = levels_up(rows, height)
    languages = in_order(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "node"), "language")
    upper = levels_up(languages, height)
    top = upper[-1].select("tree", "position", F.expr("cast(array() as array<string>)").alias("path"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    paths = outer_paths(upper, top, height).drop("subroot", "tree")
    roots = languages.join(paths, "position").select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("node").alias("subroot"), "root")
    outer = outer_paths(levels[1:], roots, height)

    def proved(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        levels = block_levels(nodes.node.tolist(), int(nodes.total.iloc[0]), height)
        top = outer.iloc[0]
        proofs = [path_within(levels, k) + list(top.path) for k in range(len(nodes))]
        found = nodes.found.where(nodes.found.notna(), nodes.node)
        roots = [folded(node, path) for node, path in zip(found, proofs)]
        return pd.DataFrame({"doc_id": nodes.doc_id, "leaf": nodes.node, "subroot": top.subroot, "root": top.root, "proof": proofs, "folded_root": roots})

    schema = "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string"
    return rows.groupBy("tree", _block(height)).cogroup(outer.groupBy("tree", "position")).applyInPandas(proved, schema)
