"""Row-level enrichment of typed employee rows: the Gold layer.

Everything is a column expression over one row, so Gold is one projection of
the typed layer: no shuffle, same row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.functions import band, compare, flag, label


def outcome_flag_columns() -> dict[str, Column]:
    """attrition_flag (exactly 'Yes') and retained_flag (exactly 'No'); anything else gives 0 in both."""
    return {
        "attrition_flag": flag(F.col("attrition") == F.lit(hr.YES)),
        "retained_flag": flag(F.col("attrition") == F.lit(hr.NO)),
    }


def band_columns(rules=hr.BANDS) -> dict[str, Column]:
    """Ordered band labels; NULL input lands in the last band."""
    return {target: band(source, bands) for source, target, bands in rules}


def label_columns(rules=hr.LABELS) -> dict[str, Column]:
    """Readable labels for coded scales; other codes and NULL give NULL."""
    return {target: label(source, mapping) for source, target, mapping in rules}


def factor_columns(factors=hr.FACTORS, bands=hr.FACTOR_BANDS) -> dict[str, Column]:
    """Seven 0/1 context flags, their unweighted count, its band and the non-predictive marker.

    The score describes groups of employees; it is not a prediction and is
    never used to rank individuals, which the always-false
    ``descriptive_indicator_is_predictive`` column records.
    """
    flags = {name: flag(compare(source, op, value)) for name, source, op, value in factors}
    parts = list(flags.values())
    count = sum(parts[1:], parts[0]).cast("int")
    return {
        **flags,
        "descriptive_factor_count": count,
        "descriptive_factor_band": band(count, bands),
        "descriptive_indicator_is_predictive": F.lit(False),
    }


def feature_columns() -> dict[str, Column]:
    """All 24 Gold feature expressions by name."""
    return {**outcome_flag_columns(), **band_columns(), **label_columns(), **factor_columns()}


def enrich(typed: DataFrame) -> DataFrame:
    """Gold: the typed columns, then the 24 feature columns in their documented order."""
    features = feature_columns()
    return typed.select("*", *[features[name].alias(name) for name in hr.GOLD_FEATURES])


def select_features(typed: DataFrame, names, keep=(hr.KEY,)) -> DataFrame:
    """``keep`` columns plus the named feature columns, computed from typed rows."""
    features = feature_columns()
    return typed.select(*keep, *[features[n].alias(n) for n in names])
