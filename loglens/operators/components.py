"""Connected components of a bipartite membership graph, by label propagation.

Members (such as nodes) belong to groups (such as time clusters); two members
are connected when they share a group, directly or through other members.
Each member starts labelled with itself.  Every round, a group takes the
smallest label among its members and each member takes the smallest label
among its groups; a pointer-jumping step then lets each member adopt the
label of its label, which roughly halves the remaining distance.  Rounds
repeat until no label changes, so the labels end as the smallest member of
each component, however long the chains.

Each round is a pair of joins and partial aggregates over the membership
edges, never a collection of a component into one task.  The label table is
checkpointed to the session's checkpoint folder every round so the plan
does not grow with the number of rounds and a lost executor only repeats
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def component_labels(edges: DataFrame, member: str, group: str) -> DataFrame:
    """(member, label): label = smallest member of the member's component."""
    edges = _cut(edges.select(member, group).distinct())
    labels = _cut(edges.select(member).distinct().withColumn("label", F.col(member)))
    while True:
        group_label = (
            edges.join(labels, member).groupBy(group).agg(F.min("label").alias("glabel"))
        )
        proposed = (
            edges.join(group_label, group).groupBy(member).agg(F.min("glabel").alias("label"))
        )
        jump = proposed.select(F.col(member).alias("_target"), F.col("label").alias("_jump"))
        jumped = proposed.join(jump, proposed["label"] == jump["_target"], "left").select(
            member, F.least("label", F.coalesce("_jump", "label")).alias("label")
        )
        new_labels = _cut(jumped)
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "_old"), member)
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels
