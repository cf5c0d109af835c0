"""Connected components of a link table, by smallest labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node of its component.

    In each round a node takes the smallest label among its own and its
    neighbours', then the label which that label's node has by now.  Jumping
    halves the way to the root, so rounds grow with the logarithm of the longest
    chain.  Each round is stored; links and labels never leave the executors.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root"))
                    .withColumn("changed", F.lit(True)), "labels")
    while not labels.where("changed").isEmpty():
        near = (both.join(labels.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        best = labels.select("node", "root").join(near, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        best = stored(best, "labels")
        jump = best.select(F.col("node").alias("root"), F.col("root").alias("further"))
        labels = stored(best.join(jump, "root").select("node", F.col("further").alias("root"),
                                                       (F.col("further") != F.col("old")).alias("changed")), "labels")
    return labels.select("node", "root")
