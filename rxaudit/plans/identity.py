"""Identity clusters: insurance numbers chained together by shared names.

The graph is bipartite (insurance numbers and normalised names, an edge per
prescription row).  Connected components are found by min-label propagation
with pointer jumping, as iterated DataFrame joins and aggregations:

1. every name takes the least label of its numbers,
2. every number takes the least label of its names,
3. every label is replaced by the label of the number it points to.

A round costs a few shuffles of the edge list; the loop stops when no label
changes.  Labels only ever decrease, so the loop ends without a round limit
and never returns an unsettled labelling.  Each round's labels are
checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.functions import forgiving_name, normalized_snils


def identity_edges(prescriptions: DataFrame) -> DataFrame:
    """Distinct (snils, name) pairs of rows that have both."""
    return (
        prescriptions.filter(F.col("snils").isNotNull() & F.col("patient_name").isNotNull())
        .select(
            normalized_snils(F.col("snils")).alias("snils"),
            F.coalesce(forgiving_name(F.col("patient_name")), F.lit("")).alias("name"),
        )
        .distinct()
    )


def connected_snils(edges: DataFrame) -> DataFrame:
    """(snils, label): the least insurance number of each one's component."""
    edges = edges.checkpoint()
    labels = edges.select("snils").distinct().withColumn("label", F.col("snils")).checkpoint()
    while True:
        name_labels = (
            edges.join(labels, "snils").groupBy("name").agg(F.min("label").alias("label"))
        )
        hop = edges.join(name_labels, "name").groupBy("snils").agg(F.min("label").alias("hop"))
        pointed = labels.select(F.col("snils").alias("hop"), F.col("label").alias("jump"))
        updated = (
            hop.join(pointed, "hop", "left")
            .select(
                "snils",
                F.least(F.col("hop"), F.coalesce(F.col("jump"), F.col("hop"))).alias("label"),
            )
            .checkpoint()
        )
        changed = (
            updated.join(labels.withColumnRenamed("label", "old"), "snils")
            .filter(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    return labels


def identity_clusters(prescriptions: DataFrame) -> DataFrame:
    """One row per insurance number: its cluster (least member) and cluster size."""
    labels = connected_snils(identity_edges(prescriptions))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "snils", F.col("label").alias("cluster"), "cluster_size"
    )
