"""Working beside the columns of a table that may have any names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = "in_"


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with every column under a name that starts with ``in_``, as no column of an operator does."""
    return docs.select(*[F.col(f"`{name}`").alias(PREFIX + name) for name in docs.columns])


def restored(docs: DataFrame, without: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``docs`` under their own names again, but for those named in ``without``."""
    return [F.col(f"`{PREFIX}{name}`").alias(name) for name in docs.columns if name.lower() not in without]
