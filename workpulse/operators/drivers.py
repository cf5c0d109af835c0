"""Attrition drivers: attrition per category of many dimensions, as lift over a baseline.

All dimensions are counted together: every row counts in its category of every
dimension, and employees with several rows are told apart by their number
(:mod:`workpulse.operators.segments`).  The baseline needs no pass of its own: every dimension covers
every row, so a window over the small result adds it up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators.segments import as_text, count_segments, profiles

DRIVER_MEANS = (
    ("average_monthly_income", "monthly_income"),
    ("average_years_at_company", "years_at_company"),
    ("average_job_satisfaction", "job_satisfaction"),
)

PAIR = ("dimension_1", "category_1", "dimension_2", "category_2")
#: Combinations that are counted in an array with a place for each; of more, only those that occur get a place.
MOST_CELLS = 1_000_000


def segment_lift(gold: DataFrame, dimensions: Sequence[tuple[str, str]] = hr.DIMENSIONS,
                 within: Sequence[str] = (), baseline_name: str = "company_attrition_rate",
                 means: Sequence[tuple[str, str]] = DRIVER_MEANS, repeated: DataFrame | None = None) -> DataFrame:
    """Per (within..., dimension, category): headcount, attritions, rate, baseline, lift, means.

    headcount counts distinct non-NULL employee numbers; attritions sums
    ``attrition_flag``; attrition_rate is its mean over rows.  The baseline is
    the mean over all rows (of the ``within`` group, when given); lift is
    rate ÷ baseline, NULL when the baseline is 0.  Unrounded.
    """
    within = list(within)
    sums = {"attritions": F.col("attrition_flag")}
    for _, column in means:
        sums |= {f"_sum_{column}": F.col(column).cast("double"), f"_n_{column}": F.col(column).isNotNull().cast("long")}
    found = profiles(gold, [*within, *[c for _, c in dimensions]], sums, repeated=repeated)
    dealt = found.select(*within, "alone", "who", "row_count", *sums, F.inline(F.array(*as_text(dimensions))))
    counted = count_segments(dealt, [*within, "dimension", "category"], list(sums))
    whole = Window.partitionBy(*within, "dimension")
    ratio = lambda up, down: F.try_divide(F.col(up).cast("double"), F.col(down))
    baseline = F.try_divide(F.sum("attritions").over(whole).cast("double"), F.sum("row_count").over(whole))
    rated = counted.withColumns({"attrition_rate": ratio("attritions", "row_count"), baseline_name: baseline})
    return rated.select(
        *within, "dimension", "category", "headcount", "attritions", "attrition_rate", baseline_name,
        ratio("attrition_rate", baseline_name).alias("attrition_lift"),
        *[ratio(f"_sum_{column}", f"_n_{column}").alias(name) for name, column in means],
    )


def attrition_drivers(gold: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The fifteen-dimension drivers table against the company-wide attrition rate."""
    return segment_lift(gold, repeated=repeated)


def unit_driver_lift(gold: DataFrame) -> DataFrame:
    """Drivers within each business unit, against the unit's own attrition rate."""
    return segment_lift(gold, within=["unit_id"], baseline_name="unit_attrition_rate", means=())


def _pair_totals(dimensions: Sequence[tuple[str, str]]):
    """A function that adds up Arrow batches of profiles per combination of two dimensions' categories."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [batch[column].dictionary_encode(null_encoding="encode") for _, column in dimensions]
            codes = [c.indices.to_numpy(zero_copy_only=False).astype(np.int64) for c in coded]
            weights = [batch[name].to_numpy(zero_copy_only=False) for name in ("alone", "attritions")]
            for i, j in combinations(range(len(dimensions)), 2):
                wide = len(coded[j].dictionary)
                cell, size = codes[i] * wide + codes[j], len(coded[i].dictionary) * wide
                cells = np.arange(size)
                if size > MOST_CELLS:
                    cells, cell = np.unique(cell, return_inverse=True)
                rows = np.bincount(cell, minlength=len(cells))
                met = np.flatnonzero(rows)
                totals = [np.bincount(cell, w, len(cells))[met].astype(np.int64) for w in weights]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dimensions[i][0]] * len(met), pa.string()), coded[i].dictionary.take(pa.array(cells[met] // wide)),
                     pa.array([dimensions[j][0]] * len(met), pa.string()), coded[j].dictionary.take(pa.array(cells[met] % wide)),
                     *[pa.array(t) for t in (totals[0], rows[met], totals[1])]], [*PAIR, "headcount", "row_count", "attritions"])
    return add_up


def segment_pairs(gold: DataFrame, dimensions: Sequence[tuple[str, str]] = hr.DIMENSIONS,
                  min_headcount: int = hr.MIN_SEGMENT_SIZE) -> DataFrame:
    """Every combination of two dimensions' categories with enough employees, highest attrition lift first.

    ``higher_single_rate`` is the larger attrition rate of the two categories
    alone; a combination below it adds nothing to what one category tells.  Rows
    are added up batch by batch; only employees with several rows are dealt out to
    every combination, to be counted once in each.
    """
    found = profiles(gold, [c for _, c in dimensions], {"attritions": F.col("attrition_flag")})
    texts = found.select(*[F.col(c).cast("string").alias(c) for _, c in dimensions], "alone", F.col("attritions").cast("long").alias("attritions"))
    names = ", ".join(f"{c} string" for c in PAIR)
    added = texts.mapInArrow(_pair_totals(dimensions), f"{names}, headcount long, row_count long, attritions long")
    pairs = F.array(*[F.struct(F.lit(a).alias("dimension_1"), F.col(x).cast("string").alias("category_1"),
                               F.lit(b).alias("dimension_2"), F.col(y).cast("string").alias("category_2"))
                      for (a, x), (b, y) in combinations(dimensions, 2)])
    # An employee's rows are brought together before they are dealt out, so that the copies are not shuffled.
    together = found.where("who is not null").select("who", *[c for _, c in dimensions]).distinct().repartition("who")
    several = together.select("who", F.inline(pairs)).distinct().groupBy(*PAIR).agg(F.count("*").alias("headcount"))
    sums = ["headcount", "row_count", "attritions"]
    counted = added.unionByName(several, allowMissingColumns=True).groupBy(*PAIR).agg(*[F.sum(c).alias(c) for c in sums])

    def rate(*categories: str) -> Column:
        same = Window.partitionBy("dimension_1", "dimension_2", *categories)
        return F.try_divide(F.sum("attritions").over(same).cast("double"), F.sum("row_count").over(same))

    rated = counted.withColumns({"attrition_rate": F.try_divide(F.col("attritions").cast("double"), F.col("row_count")),
                                 "company": rate(), "rate_1": rate("category_1"), "rate_2": rate("category_2")})
    return rated.where(F.col("headcount") >= min_headcount).select(
        *PAIR, "headcount", "attritions", "attrition_rate", F.try_divide("attrition_rate", "company").alias("attrition_lift"),
        F.greatest("rate_1", "rate_2").alias("higher_single_rate")).orderBy(F.desc("attrition_lift"), F.desc("headcount"))


def approx_headcount_by_dimension(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (dimension, category): exact row count and a HyperLogLog++ distinct headcount.

    The sketch is merged map-side, so the only shuffle carries one small
    sketch per category and partition, whatever the number of employees.
    """
    stacked = gold.select(hr.KEY, F.inline(F.array(*as_text(hr.DIMENSIONS))))
    return stacked.groupBy("dimension", "category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(hr.KEY, rsd).alias("approx_headcount"),
    )


def approx_headcount_error(gold: DataFrame) -> DataFrame:
    """Per (dimension, category): exact and approximate headcount and their relative difference."""
    exact = segment_lift(gold, means=()).select("dimension", "category", "headcount")
    sketch = approx_headcount_by_dimension(gold).select(
        F.col("dimension").alias("_dimension"), F.col("category").alias("_category"), "approx_headcount")
    same = (F.col("dimension") == F.col("_dimension")) & F.col("category").eqNullSafe(F.col("_category"))
    off = F.abs(F.col("approx_headcount") - F.col("headcount"))
    return exact.join(sketch, same, "left").select("dimension", "category", "headcount", "approx_headcount",
                                                   F.try_divide(off.cast("double"), F.col("headcount")).alias("relative_error"))
