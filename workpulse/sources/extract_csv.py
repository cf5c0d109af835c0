"""Reading delivered extract CSV files as all-text rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse import hr


def text_schema(fields: Sequence[str] = hr.SOURCE_FIELDS) -> T.StructType:
    """All-STRING schema over the given header names; no type is ever inferred."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in fields])


def check_csv_paths(paths: Sequence[str]) -> list[str]:
    """Fail unless there is at least one path and every path names a ``.csv`` file."""
    paths = list(paths)
    if not paths:
        raise ValueError("no extract files to read")
    bad = sorted(p for p in paths if not p.lower().endswith(".csv"))
    if bad:
        raise ValueError(f"extract paths must end in .csv: {bad}")
    return paths


def read_extract_csv(spark: SparkSession, paths: Sequence[str],
                     fields: Sequence[str] = hr.SOURCE_FIELDS) -> DataFrame:
    """Read extract CSV files (UTF-8, header line) as 35 STRING columns plus ``source_file``.

    Every file's header is validated against ``fields`` and every data line
    must have exactly as many fields as the header (FAILFAST), so a malformed
    file fails the job instead of yielding shifted or padded rows.  A missing
    file fails when the read is planned.  Surrounding spaces, tabs and
    no-break spaces are kept; an empty field reads as NULL.

    Malformed lines are found while parsing.  Lines are always parsed whole, so
    the first action fails even when it reads few columns or only counts.
    """
    paths = check_csv_paths(paths)
    return (
        spark.read.schema(text_schema(fields))
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("columnPruning", False)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
