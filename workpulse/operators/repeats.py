"""Telling rows of employees with one row from rows of employees with several, without moving rows.

Nearly all employees have one row, which needs no comparison with others.  Only the
numbers themselves are counted by a shuffle; the repeated ones then become a bitmap
that every task looks its rows up in.  Numbers are 32-bit integers, so the bitmap has
an upper bound (about 600 MB if repeated numbers are spread over all of them), and
200 million consecutive numbers take about 30 MB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse import hr

WORDS = 32  # 64-bit words in a block of the bitmap, for 2,048 numbers


def _place(key: str) -> tuple[Column, Column, Column]:
    """Block, word in the block and bit in the word of a number."""
    number = F.col(key).cast("long")
    return F.shiftright(number, 11), F.shiftright(number, 6).bitwiseAND(WORDS - 1).cast("int"), number.bitwiseAND(63).cast("int")


def repeated_numbers(rows: DataFrame, key: str = hr.KEY) -> DataFrame:
    """The bitmap of numbers that are on several rows, in blocks; it can be stored and used for other tables of the same employees."""
    block, word, bit = _place(key)
    several = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return several.groupBy(block.alias("_block")).agg(
        F.array(*[F.coalesce(F.bit_or(F.when(word == i, one)), F.lit(0).cast("long")) for i in range(WORDS)]).alias("_words"))


def mark_repeated(rows: DataFrame, name: str, key: str = hr.KEY, repeated: DataFrame | None = None) -> DataFrame:
    """``rows`` with the boolean ``name``: whether the row's number is on other rows too; false without a number.

    ``repeated`` is what :func:`repeated_numbers` found, if it is known already.
    """
    block, word, bit = _place(key)
    bitmap = repeated_numbers(rows, key) if repeated is None else repeated
    found = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmap), block == F.col("_block"), "left").select(*rows.columns, found.alias(name))


def split_repeated(rows: DataFrame, key: str = hr.KEY) -> tuple[DataFrame, DataFrame]:
    """The rows whose number is on other rows too, and the rest.

    Both are joins that only filter, so Spark looks numbers up before it computes the other columns.
    """
    block, word, bit = _place(key)
    bitmap = F.broadcast(repeated_numbers(rows, key))
    same = (block == F.col("_block")) & (F.getbit(F.get("_words", word), bit) == 1)
    return rows.join(bitmap, same, "left_semi"), rows.join(bitmap, same, "left_anti")
