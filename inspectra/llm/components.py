"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge table (a, b); the root is the component's smallest node.

    Each round a node takes the smallest label among itself and its neighbours,
    then its label's own label, so that long chains shorten quickly.  The labels
    are written every round; rounds repeat until none changes.  Loops and
    repeated edges do no harm.  No edges give no rows.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        spread = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        labels = materialize(spread.join(above, "root", "left").select(
            "node", F.least("root", "above").alias("root"), (F.least("root", "above") < F.col("old")).alias("changed")), "labels")
        if labels.where("changed").isEmpty():
            return labels.select("node", "root")
        labels = labels.select("node", "root")
