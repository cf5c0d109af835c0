"""Landing and typing of extract lines: the raw (Bronze) and typed (Silver) layers.

Both are pure projections of the delivered lines plus one lookup of the file
name, so they run as narrow map stages with no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.functions import snake_case_all, strict_int, trim_spaces


class ColumnContractError(ValueError):
    """The delivered columns are not exactly the expected source fields."""


def check_columns(columns: Sequence[str], expected: Sequence[str] = hr.FIELDS) -> None:
    """Fail with sorted lists of missing and unexpected names; column order is free."""
    actual, wanted = set(columns), set(expected)
    missing, unexpected = sorted(wanted - actual), sorted(actual - wanted)
    if missing or unexpected or len(columns) != len(actual):
        raise ColumnContractError(
            f"source columns do not match the contract: missing={missing}, unexpected={unexpected}"
        )


def normalize_columns(df: DataFrame, keep: Sequence[str] = hr.LINE_KEYS + hr.LINEAGE) -> DataFrame:
    """Rename every column except ``keep`` to snake_case; colliding names are an error."""
    source = [c for c in df.columns if c not in keep]
    renamed = snake_case_all(source)
    mapping = dict(zip(source, renamed))
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def land(rows: DataFrame, files: DataFrame | None = None,
         loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The raw layer: delivered lines as text under normalised names, with lineage.

    ``rows`` holds the 35 source fields (any header spelling that normalises
    to the expected names, in any order) plus ``file_id``, ``unit_id`` and
    ``line_number``.  Values are kept as delivered, untrimmed; repeated lines
    stay.  With ``files`` given, ``source_file`` is the delivering file's name
    and ``loaded_at`` one load time for the whole run (now, unless given).
    Without ``files`` the two lineage columns are left out, which analytic
    jobs use to skip the file lookup.

    The column check runs on the schema alone, before anything is read or
    written.
    """
    named = normalize_columns(rows, keep=hr.LINE_KEYS)
    check_columns([c for c in named.columns if c not in hr.LINE_KEYS])
    out = named.select(*hr.FIELDS, *hr.LINE_KEYS)
    if files is None:
        return out
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    names = files.select("file_id", F.col("file_name").alias("source_file"))
    return (out.join(names, on="file_id", how="left")
            .select(*hr.FIELDS, *hr.LINE_KEYS, "source_file",
                    F.lit(stamp).cast("timestamp").alias("loaded_at")))


def type_fields(raw: DataFrame) -> DataFrame:
    """The typed layer: trimmed text, strictly parsed integers, fixed column order.

    Text fields lose leading and trailing U+0020 spaces only.  Numeric fields
    become INT when their text is a plain whole number that fits 32 bits, else
    NULL (see :func:`workpulse.functions.strict_int`).  No row is dropped,
    merged or deduplicated; position and lineage columns pass through.
    """
    passthrough = [c for c in (*hr.LINE_KEYS, *hr.LINEAGE) if c in raw.columns]
    return raw.select(*typed_columns(), *passthrough)


def typed_columns() -> list:
    """The 35 typed field expressions over raw text columns of the same names."""
    return [(trim_spaces(f) if f in hr.TEXT_FIELDS else strict_int(f)).alias(f) for f in hr.FIELDS]


def typed_rows(rows: DataFrame, files: DataFrame | None = None,
               loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Land and type in one lazy plan (one map stage)."""
    return type_fields(land(rows, files, loaded_at))
