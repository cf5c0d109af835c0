"""A small aggregate algebra with exact distinct-key counts.

``summarize(df, by, aggs)`` evaluates named aggregates per group.  Row
aggregates (row counts, sums, means, conditional counts) are decomposable and
run as one grouped aggregation with map-side partial aggregation.  Distinct
counts of the employee key (optionally under a condition) run in two levels:

1. group by ``by + key``: one row per group and employee, carrying a 0/1 mark
   per conditional distinct count and partial sums for the row aggregates;
2. group by ``by``: count marks, add up partial sums.

Any number of conditional distinct counts thus costs one shuffle keyed by
(group, employee) plus one tiny shuffle of per-partition partials, instead of
one ``Expand`` copy of every row per distinct expression.  A hot key (one
employee or the NULL key holding a large share of rows) collapses in the
map-side partial aggregation, so no single task receives its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators.repeats import mark_repeated


@dataclass(eq=False)
class Agg:
    """One named aggregate.

    kind is ``rows`` (row count), ``sum``, ``mean`` (over non-NULL values),
    ``count_if`` (rows where a condition holds) or ``distinct`` (distinct
    non-NULL keys among rows where an optional condition holds).  ``blank``
    turns a distinct count of 0 into NULL, the convention of dashboard
    measures; ``scale`` divides a mean afterwards.
    """

    name: str
    kind: str
    column: str | None = None
    condition: Column | None = None
    blank: bool = False
    scale: float | None = None
    extra: dict = field(default_factory=dict)


def rows(name: str) -> Agg:
    return Agg(name, "rows")


def total(name: str, column: str) -> Agg:
    return Agg(name, "sum", column=column)


def mean(name: str, column: str, scale: float | None = None) -> Agg:
    return Agg(name, "mean", column=column, scale=scale)


def count_if(name: str, condition: Column) -> Agg:
    return Agg(name, "count_if", condition=condition)


def distinct(name: str, condition: Column | None = None, blank: bool = False) -> Agg:
    return Agg(name, "distinct", condition=condition, blank=blank)


def _one_pass(a: Agg) -> Column:
    if a.kind == "rows":
        return F.count(F.lit(1)).alias(a.name)
    if a.kind == "sum":
        return F.sum(a.column).alias(a.name)
    if a.kind == "mean":
        value = F.avg(a.column)
        return (value / F.lit(a.scale) if a.scale else value).alias(a.name)
    if a.kind == "count_if":
        return F.count_if(F.coalesce(a.condition, F.lit(False))).alias(a.name)
    raise ValueError(f"aggregate kind {a.kind!r} needs the two-level path")


def _counted(a: Agg, key: str) -> Column:
    """Whether a row makes its key count."""
    cond = F.col(key).isNotNull()
    return cond if a.condition is None else cond & F.coalesce(a.condition, F.lit(False))


def _partials(a: Agg, i: int, key: str) -> list[Column]:
    p = f"_p{i}"
    if a.kind == "rows":
        return [F.count(F.lit(1)).alias(p)]
    if a.kind == "sum":
        return [F.sum(a.column).alias(p)]
    if a.kind == "mean":
        return [F.sum(a.column).alias(p), F.count(a.column).alias(p + "n")]
    if a.kind == "count_if":
        return [F.count_if(F.coalesce(a.condition, F.lit(False))).alias(p)]
    if a.kind == "distinct":
        return [F.max(F.when(_counted(a, key), F.lit(1))).alias(p)]
    raise ValueError(f"unknown aggregate kind {a.kind!r}")


def _final(a: Agg, i: int, added: bool = False) -> Column:
    """Puts partials together; distinct keys are marks to count, or numbers if they were ``added`` up already."""
    p = f"_p{i}"
    if a.kind in ("rows", "count_if", "sum"):
        return F.sum(p).alias(a.name)
    if a.kind == "mean":
        value = F.try_divide(F.sum(p).cast("double"), F.sum(p + "n"))
        return (value / F.lit(a.scale) if a.scale else value).alias(a.name)
    if a.kind == "distinct":
        n = F.coalesce(F.sum(p), F.lit(0)) if added else F.count(p)
        return (F.nullif(n, F.lit(0)) if a.blank else n).alias(a.name)
    raise ValueError(f"unknown aggregate kind {a.kind!r}")


def summarize(df: DataFrame, by: Sequence[str], aggs: Sequence[Agg], key: str = hr.KEY,
              repeated: DataFrame | None = None) -> DataFrame:
    """Evaluate ``aggs`` per distinct value of ``by`` (NULL is a group of its own).

    With no grouping columns the result is one row, also over empty input.
    Output columns: the ``by`` columns, then the aggregates in the given order.
    With the bitmap of ``repeated`` keys (:mod:`workpulse.operators.repeats`), only
    their rows are grouped by key; the others are counted like plain numbers.
    """
    by = list(by)
    aggs = list(aggs)
    if not any(a.kind == "distinct" for a in aggs):
        return df.groupBy(*by).agg(*[_one_pass(a) for a in aggs])
    if key in by:
        raise ValueError("the distinct key cannot also be a grouping column")
    if repeated is not None:
        who = F.when(F.col("_several"), F.col(key)).alias("_who")
        found = [F.count_if(_counted(a, key)).alias(f"_p{i}") if a.kind == "distinct" else c
                 for i, a in enumerate(aggs) for c in _partials(a, i, key)]
        per_key = mark_repeated(df, "_several", key, repeated).groupBy(*by, who).agg(*found)
        once = {f"_p{i}": F.when(F.col("_who").isNull(), F.col(f"_p{i}")).otherwise(F.least(f"_p{i}", F.lit(1)))
                for i, a in enumerate(aggs) if a.kind == "distinct"}
        return per_key.withColumns(once).groupBy(*by).agg(*[_final(a, i, added=True) for i, a in enumerate(aggs)])
    per_key = df.groupBy(*by, key).agg(*[c for i, a in enumerate(aggs) for c in _partials(a, i, key)])
    return per_key.groupBy(*by).agg(*[_final(a, i) for i, a in enumerate(aggs)])


def rate(numerator: str, denominator: str) -> Column:
    """numerator ÷ denominator as DOUBLE; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator))


def drop_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Leave out rows whose listed columns are all NULL."""
    if not columns:
        return df
    keep = F.lit(False)
    for c in columns:
        keep = keep | F.col(c).isNotNull()
    return df.filter(keep)


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row, NULLs and their places included.

    Grouping by both tells wide rows apart while only 16 bytes of each are shuffled.
    """
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"_row{seed}") for seed in (1, 2)]
