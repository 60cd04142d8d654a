"""Connected components over a bipartite graph of entities and shared keys.

Entities (customer ids) are linked through the keys they share (an email, a
phone number). Linking every pair of entities that share a key would emit a
quadratic number of edges for a popular key, so the graph is kept bipartite:
one edge per (entity, key). Labels propagate by alternating minimum steps
(each key takes the smallest label of its entities, each entity the smallest
label of its keys, then the label of its label) until no label changes.
The last hop shortens chains geometrically, so the number of steps grows
with the logarithm of the longest chain rather than its length. Every step
is two aggregations over the edge list and one join of the labels; each step's labels are written with ``checkpoint()`` (to
the session's shared checkpoint folder), so long chains neither grow the plan
nor replay from the start after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    edges: DataFrame,
    entity: str = "entity",
    key: str = "key",
    entities: DataFrame | None = None,
) -> DataFrame:
    """Component label (smallest entity id) and size for every entity.

    ``edges`` holds (entity, key) pairs; ``entities`` optionally lists
    entities that may have no edge (they form components of size one).
    Returns columns ``entity``, ``component`` and ``size``.
    """
    e = edges.select(F.col(entity).alias("entity"), F.col(key).alias("key")).distinct()
    nodes = e.select("entity")
    if entities is not None:
        nodes = nodes.unionByName(entities.select(F.col(entity).alias("entity")))
    labels = nodes.distinct().select("entity", F.col("entity").alias("label"))
    e = e.checkpoint()
    labels = labels.checkpoint()
    # Every step but the last lowers some label, so the loop ends.
    while True:
        key_labels = e.join(labels, "entity").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = e.join(key_labels, "key").groupBy("entity").agg(F.min("klabel").alias("plabel"))
        stepped = labels.join(proposed, "entity", "left").select(
            "entity", F.col("label").alias("old"), F.least("label", F.coalesce("plabel", "label")).alias("label")
        )
        # Shortcut: an entity may take its label's own label, which is in the
        # same component and no larger, so long chains collapse in few steps.
        hop = stepped.select(F.col("entity").alias("label"), F.col("label").alias("hop"))
        new = (
            stepped.join(hop, "label", "left")
            .select("entity", "old", F.least("label", F.coalesce("hop", "label")).alias("label"))
            .withColumn("changed", F.col("label") != F.col("old"))
            .checkpoint()
        )
        labels = new.select("entity", "label")
        # The convergence test scans the checkpointed labels, no extra join.
        if new.where("changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("entity", F.col("label").alias("component"), "size")
