"""The tree of shared beginnings of conversations, so that shared turns are stored and computed once.

Every conversation is a path from the root, one node a turn.  Most nodes belong
to one conversation alone and need no grouping.  Count-min screening finds them:
the digest of every beginning counts in two cells, and where either cell counts
one, no other conversation begins alike.  These nodes are made where they are.
Only beginnings that may be shared are shuffled and grouped exactly.

A node is known by its smallest member.  That conversation is also the smallest
member of all nodes further down its own path, so what a node's subtree adds up
to is the sum of one contribution for each member: a fixed number of joins and
sums, however deep the tree is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from workpulse.llm.bitmaps import bits_for, collect_bitmap, is_set, leading
from workpulse.llm.lookup import lookup
from workpulse.llm.storage import stored

DIGEST = ["one", "two"]


class PrefixTree(NamedTuple):
    """``nodes``: one, two (the node's digest), conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes.

    ``ends``: one, two (a node's digest) and conv_id of each conversation that ends there.
    """

    nodes: DataFrame
    ends: DataFrame


def beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, one, two, size, ends) for every beginning of every conversation, the empty one included.

    The digest combines the hashes of all turns with their places; ``size`` is
    the length in bytes of the last text.  Only hashes are shuffled, no text.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.select("conv_id", F.lit(True).alias("said"), "turn", said[0].alias("role"), F.xxhash64(F.lit(1), *said).alias("h1"),
                        F.xxhash64(F.lit(2), *said).alias("h2"), F.octet_length(said[1]).cast("long").alias("size"))
    roots = ids.distinct().select("conv_id", F.lit(False).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                  F.lit("").alias("role"), *[F.lit(0).cast("long").alias(c) for c in ("h1", "h2", "size")])
    order = W.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "role", "h1", "h2")
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = rows.unionByName(roots).where("conv_id is not null").withColumn("depth", F.row_number().over(order).cast("long") - 1)
    step = {c: F.when(F.col("said"), F.xxhash64("depth", c)).otherwise(F.lit(0).cast("long")) for c in ("h1", "h2")}
    return placed.select("conv_id", "depth", F.bit_xor(step["h1"]).over(so_far).alias("one"), F.bit_xor(step["h2"]).over(so_far).alias("two"),
                         "size", F.lead("conv_id").over(order).isNull().alias("ends"))


def maybe_shared(paths: DataFrame):
    """A condition that holds for all beginnings of two or more conversations, and for few others."""
    bits = bits_for(paths.count(), each=4)

    def crowded(column: str) -> np.ndarray:
        return collect_bitmap(paths.groupBy(leading(column, bits).alias("place")).count().where("count > 1"), bits)

    cells = paths.sparkSession.sparkContext.broadcast([crowded(c) for c in DIGEST])

    @F.pandas_udf("boolean")
    def crowded_in_both(one: pd.Series, two: pd.Series) -> pd.Series:
        first, second = (is_set(cell, h.to_numpy().view(np.uint64)) for cell, h in zip(cells.value, (one, two)))
        return pd.Series(first & second)

    return crowded_in_both(*DIGEST)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree over ``turns`` (conv_id, turn, role, text), with the conversations of ``conversations`` (conv_id) as well.

    Turns are ordered by ``turn``, null first; turns with one number by role, then
    by a hash of their text.  Null roles and texts count as empty.  Rows without
    a conv_id are left out; a conversation without turns ends at the root.
    Repeated rows are repeated turns.  Without any conversation there is no node.
    """
    paths = stored(beginnings(turns, conversations), "beginnings")
    shared = maybe_shared(paths)
    alone = paths.where(~shared).select(*DIGEST, "conv_id", "depth", F.lit(1).cast("long").alias("n_convs"),
                                        F.col("ends").cast("long").alias("n_ends"), "size")
    grouped = paths.where(shared).groupBy(*DIGEST, "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"), F.max("size").alias("size"))
    own = W.partitionBy("conv_id")
    down = own.orderBy(F.desc("depth")).rowsBetween(W.unboundedPreceding, W.currentRow)
    nodes = stored(alone.unionByName(grouped).select(
        *DIGEST, "conv_id", "depth", "n_convs",
        F.min("depth").over(own).alias("top"), F.max("depth").over(own).alias("last"),
        F.sum((F.col("n_convs") - 1) * F.col("size")).over(down).alias("saved"),
        F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).over(own).alias("leaf")), "tree-nodes")

    tops = nodes.where("depth = top and top > 0").select("conv_id", "top", "saved", "leaf")
    above = stored(paths.select(*DIGEST, "conv_id", "depth").join(tops, "conv_id").where("depth < top"), "tree-branches")
    added = above.groupBy(*DIGEST).agg(F.sum("saved").alias("more_saved"), F.sum("leaf").alias("more_leaves"),
                                       F.count_if(F.col("depth") == F.col("top") - 1).alias("branches"))
    branches = stored(above.where("depth = top - 1").select(*DIGEST, F.col("conv_id").alias("child")), "tree-parents")
    parents = lookup(branches, nodes.select(*DIGEST, F.col("conv_id").alias("parent")), DIGEST).select(
        F.col("child").alias("conv_id"), "parent")
    zero = F.lit(0).cast("long")
    tree = nodes.join(added, DIGEST, "left").join(parents, "conv_id", "left").select(
        *DIGEST, "conv_id", "depth",
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        "n_convs", (F.coalesce("branches", zero) + (F.col("depth") < F.col("last")).cast("long")).alias("n_children"),
        (F.col("leaf") + F.coalesce("more_leaves", zero)).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", zero)).alias("saved_bytes"))
    return PrefixTree(tree, paths.where("ends").select(*DIGEST, "conv_id"))
