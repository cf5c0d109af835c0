"""Exact employee counts for very many segments at once, from one scan.

Counting distinct employees in hundreds of overlapping segments would copy every
row once per segment into a shuffle.  Nearly all employees have a single row,
though, which can be added up in any segment like a plain number.  Only the few
employees with several rows keep their number in :func:`profiles`, so that
:func:`count_segments` counts them once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators.repeats import mark_repeated


def profiles(rows: DataFrame, columns: Sequence[str], sums: Mapping[str, Column] | None = None, key: str = hr.KEY,
             repeated: DataFrame | None = None) -> DataFrame:
    """Every row with ``columns``, ``row_count``, the ``sums``, ``alone`` and ``who``.

    ``alone`` is 1 for an employee with a single row, who then has no ``who``; of
    others ``who`` is the employee number.  Rows without a number are kept for the
    sums and count no one.  Profiles stay where they are read: only numbers are shuffled,
    and not even these if the bitmap of ``repeated`` numbers is given.
    """
    values = rows.select(key, *columns, F.lit(1).cast("long").alias("row_count"), *[c.alias(n) for n, c in (sums or {}).items()])
    return mark_repeated(values, "_several", key, repeated).select(
        *columns, "row_count", *(sums or {}), (~F.col("_several") & F.col(key).isNotNull()).cast("long").alias("alone"),
        F.when(F.col("_several"), F.col(key)).alias("who"))


def count_segments(dealt: DataFrame, by: Sequence[str], sums: Sequence[str] = (), more: Mapping[str, Column] | None = None,
                   again: Mapping[str, Column] | None = None) -> DataFrame:
    """Per ``by``: headcount of distinct employees, row_count and ``sums`` of profiles dealt out to segments.

    ``more`` holds further aggregates of the dealt rows, first taken per employee
    who is counted by number, and ``again`` tells how these are put together.
    """
    added = ["row_count", *sums]
    parts = dealt.groupBy(*by, "who").agg(F.sum("alone").alias("alone"), *[F.sum(c).alias(c) for c in added],
                                          *[c.alias(n) for n, c in (more or {}).items()])
    return parts.groupBy(*by).agg((F.sum("alone") + F.count("who")).alias("headcount"), *[F.sum(c).alias(c) for c in added],
                                  *[c.alias(n) for n, c in (again or {}).items()])


def merge_counted(rows: DataFrame, by: Sequence[str], counts: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """``sums`` and ``counts`` of employees per ``by`` and ``who``: added up for employees with one row, once each for others."""
    return rows.groupBy(*by, "who").agg(*[F.when(F.col("who").isNull(), F.sum(n)).otherwise(F.max(n)).alias(n) for n in counts],
                                        *[F.sum(n).alias(n) for n in sums])


def as_text(dimensions: Sequence[tuple[str, str]]) -> list[Column]:
    """(dimension, category) of each dimension, the category as text; NULL is a category of its own."""
    return [F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("category")) for name, column in dimensions]
