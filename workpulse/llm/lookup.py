"""Joins with a table of unique keys when some keys hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.llm.storage import stored

#: A key is common when it holds more than this share of the rows, so at most 1,000 keys are.
COMMON_SHARE = 0.001
#: Fewer rows of one key than this never trouble a task.
HARMLESS = 100_000


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str], times: str | None = None) -> DataFrame:
    """Inner join of ``rows``, a stored table, with ``table``, where each value of ``keys`` occurs once.

    Rows with a common key never travel: the few matches of these keys are
    broadcast.  All others are joined by a shuffle.  ``times`` names a column of
    ``table`` that tells how many rows have each key, which saves counting them.
    """
    keys = list(keys)
    total = rows.count()
    if total <= HARMLESS:
        return rows.join(table, keys)
    counts = rows.groupBy(*keys).count() if times is None else table.select(*keys, F.col(times).alias("count"))
    common = stored(counts.where(F.col("count") > max(HARMLESS, COMMON_SHARE * total)).drop("count"), "common-keys")
    if common.isEmpty():
        return rows.join(table, keys)
    few = F.broadcast(stored(table.join(F.broadcast(common), keys), "common-matches"))
    rest = rows.join(F.broadcast(common), keys, "left_anti").join(table, keys)
    return rows.join(few, keys).unionByName(rest)
