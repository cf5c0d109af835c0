"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a cap: at most ``max_epochs`` passes over its
words.  Sources whose share exceeds their cap are clamped to it, and the excess
goes to the others in proportion to their weights until no target is above its
cap.  A target is then met by whole passes over the source plus one fractional
pass over a seeded random part of its documents.

Only the per-source plan is ever gathered.  The fractional pass is described by
one cut per source in the order of a seeded row hash, found in two steps: word
counts per hash range, then the rows of the single range that holds the cut.  A
source with most of the corpus is therefore never handled by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from workpulse.llm.columns import restored, set_aside
from workpulse.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: The row hash is cut into 2**12 ranges to find where a fractional pass ends.
RANGE_BITS = 12


def word_count(text: str) -> Column:
    """Words separated by ASCII white space; null and empty texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int, prefix: str = "") -> Column:
    """The seeded hash that orders a source's documents for its fractional pass."""
    return F.xxhash64(f"{prefix}doc_id", f"{prefix}text", F.lit(seed))


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Stored narrow table (doc_id, source, size, draw) of all documents: the text is read once."""
    return stored(docs.select("doc_id", "source", word_count("text").alias("size"), draw(seed).alias("draw")),
                  "mix-sizes")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources in code point order, null last, the given weights in turn: (source, weight)."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.element_at(cycle, (place % len(weights) + 1).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, words: float, max_epochs: float) -> DataFrame:
    """Targets of sources (source, source_size, weight) that share ``words`` times all words.

    Sources are clamped in the order of cap / weight.  With the caps of the
    earlier ones taken off, ``level`` is the words per unit of weight left for
    the rest; a source is clamped when its cap is not above its share at that
    level.  The first source below its cap fixes the level of all others.  With
    more words asked for than all caps together, every source is at its cap.
    Sources of weight zero or less, or none, get nothing.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.when(F.col("_weight") > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(0.0)
    everything = W.partitionBy()
    earlier = W.orderBy(F.col("_fills_at"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    taken = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    return (sources.withColumn("_weight", weight).withColumn("_cap", cap)
            .withColumn("_fills_at", F.when(F.col("_weight") > 0, F.col("_cap") / F.col("_weight")).otherwise(0.0))
            .withColumn("_words", F.sum("source_size").over(everything) * F.lit(float(words)))
            .withColumn("_left", F.sum("_weight").over(everything) - taken("_weight"))
            .withColumn("_level", F.when(F.col("_left") > 0, (F.col("_words") - taken("_cap")) / F.col("_left")))
            .withColumn("_open", F.coalesce(F.col("_fills_at") > F.col("_level"), F.lit(False)))
            .withColumn("_level", F.max(F.when(F.col("_open"), F.col("_level"))).over(everything))
            .withColumn("target", F.when(F.col("_open"), F.least(F.col("_cap"), F.col("_level") * F.col("_weight")))
                        .otherwise(F.col("_cap")))
            .select("source", "source_size", "target"))


def mix_plan(sizes: DataFrame, weights: tuple[float, ...], words: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Per source: source_size, target, whole passes, and the last draw of its fractional pass (null: none).

    ``sizes`` is the table of :func:`measured`.
    """
    part = F.shiftright("draw", 64 - RANGE_BITS)
    ranges = stored(sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words")), "mix-ranges")
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = (totals.join(repeating_weights(totals, weights).withColumnRenamed("source", "_source"),
                            F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(water_fill(weighted, words, max_epochs).withColumn("whole", whole.cast("long"))
                     .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    named = targets.select(F.col("source").alias("_source"), "rest")
    running = F.sum("words").over(W.partitionBy("source").orderBy("part"))
    reached = (ranges.withColumn("upto", running).join(named, F.col("source").eqNullSafe(F.col("_source")))
               .where((F.col("rest") > 0) & (F.col("upto") >= F.col("rest")))
               .groupBy("source").agg(F.min_by(F.struct("part", (F.col("upto") - F.col("words")).alias("before"),
                                                        "rest"), "part").alias("cut"))
               .select(F.col("source").alias("_source"), "cut.*"))
    reached = stored(reached, "mix-reached")
    inside = sizes.join(reached, F.col("source").eqNullSafe(F.col("_source")) & (part == F.col("part")))
    upto = F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("draw", "doc_id")
                                                .rowsBetween(W.unboundedPreceding, 0))
    floor = F.try_subtract(F.shiftleft("part", 64 - RANGE_BITS), F.lit(1))  # all draws of the earlier ranges; null: none
    cuts = (inside.withColumn("nearer", upto - F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.coalesce(F.max(F.when(F.col("nearer"), F.col("draw"))), F.max(floor)).alias("cut"))
            .withColumnRenamed("source", "_source"))
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select("source", "source_size", "target", "whole", "cut"), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame, row_draw: Column) -> DataFrame:
    """``rows`` with their source's plan as the struct ``_plan`` and the number of copies to take, ``_copies``.

    The stored plan has one row per source, so Spark knows its size: it is
    broadcast below the session's threshold and joined by shuffle above it.
    """
    one = plan.select(F.struct("source", "source_size", "target", "whole", "cut").alias("_plan"))
    extra = F.coalesce((row_draw <= F.col("_plan.cut")).cast("int"), F.lit(0))
    return (rows.join(one, F.col("source").eqNullSafe(F.col("_plan.source")))
            .withColumn("_copies", (F.col("_plan.whole") + extra).cast("int")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), words: float = 1.5, max_epochs: float = 2.0,
        seed: int = 0) -> DataFrame:
    """The mixed corpus: every row of ``docs`` repeated as often as its source's plan takes it.

    Columns stay as they are.  Rows of sources with no words are left out: they
    have nothing to contribute.  An empty table gives an empty table.
    """
    plan = mix_plan(measured(docs, seed), weights, words, max_epochs)
    rows = set_aside(docs).withColumns({"source": F.col("in_source"), "draw": draw(seed, "in_")})
    taken = with_copies(rows, plan, F.col("draw")).where("_copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*restored(docs))


def mix_amounts(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), words: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Per document the words that :func:`mix` takes: doc_id, size, source_size, target, taken, copies."""
    sizes = measured(docs, seed)
    plan = mix_plan(sizes, weights, words, max_epochs)
    return with_copies(sizes, plan, F.col("draw")).select(
        "doc_id", "size", F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").alias("target"),
        (F.col("size") * F.col("_copies")).alias("taken"), F.col("_copies").alias("copies"))
