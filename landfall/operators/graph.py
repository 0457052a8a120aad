"""Connected components of a bipartite record-to-key graph.

Records are linked through the keys they share (an id, a name); components
are found by alternating min-label propagation: every key takes the least
label of its records, every record the least label of its keys, until no
label changes.  Labels are node ids of the same component, so after each
propagation every node also takes its label's own label (pointer jumping),
which shortens long chains geometrically instead of one link per round.
Each round is two aggregates with map-side partial steps, so a key shared by a large share of the records is combined before its shuffle.
Labels are stored every round in the shared job folder, as compressed columns,
cutting the lineage so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import materialized


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Component label (least node id) of every node in ``edges`` (node, key); runs to convergence."""
    edges = materialized(edges.select(node, key).distinct(), "graph-edges")
    labels = materialized(edges.select(node).distinct().withColumn("label", F.col(node)), "graph-labels")
    while True:
        key_label = edges.join(labels, node).groupBy(key).agg(F.min("label").alias("kl"))
        # New label and old label side by side, so the change count needs no second join.
        spread = edges.join(key_label, key).groupBy(node).agg(F.min("kl").alias("kl"))
        parent = labels.select(F.col(node).alias("_parent"), F.col("label").alias("pl"))
        step = materialized(
            labels.join(spread, node, "left")
            .join(parent, F.col("label") == F.col("_parent"), "left")
            .select(node, F.least("label", "kl", "pl").alias("label"), F.col("label").alias("old")),
            "graph-labels",
        )
        changed = step.where(F.col("label") < F.col("old")).count()
        labels = step.select(node, "label")
        if changed == 0:
            return labels
