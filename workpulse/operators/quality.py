"""Data-quality checks, the quality report, the gate and row quarantine.

Each check yields one BIGINT and passes only at 0.  Row rules are Column
predicates that mark a violating row, so one aggregate pass over a table
evaluates all of them together (``count_if`` per rule) instead of one Spark
action per check.  A row counts once per rule however many of its columns
are wrong.  Only the required-field and the two Yes/No domain rules treat
NULL as a violation; elsewhere a NULL comparison passes.

The report adds up the totals of all tables by check; no join is needed, and
each table is read once (the typed table twice, for its repeated keys and rows).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators.aggregates import row_hashes
from workpulse.operators.repeats import mark_repeated

PASS, FAIL = "PASS", "FAIL"

# Leading or trailing ASCII control characters and spaces (code points up to U+0020).
_OUTER_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def row_rules() -> dict[str, Column]:
    """Per-row violation predicates of the typed layer, by check name (never NULL)."""
    return {
        "dq_required_fields": _any([F.col(c).isNull() for c in hr.REQUIRED_FIELDS]),
        "dq_attrition_domain": _any([F.col("attrition").isNull(),
                                     ~F.col("attrition").isin(hr.YES, hr.NO)]),
        "dq_overtime_domain": _any([F.col("over_time").isNull(),
                                    ~F.col("over_time").isin(hr.YES, hr.NO)]),
        "dq_survey_range": _any([~F.col(c).between(1, 4) for c in hr.SURVEY_FIELDS]),
        "dq_performance_domain": _any([~F.col("performance_rating").isin(3, 4)]),
        "dq_non_negative": _any([F.col(c) < 0 for c in hr.NON_NEGATIVE_FIELDS]),
        "dq_tenure_within_career": _any([F.col("years_at_company") > F.col("total_working_years")]),
        "dq_durations_within_tenure": _any([F.col(c) > F.col("years_at_company")
                                            for c in hr.WITHIN_TENURE_FIELDS]),
        "dq_constant_fields": _any([F.col(c) != F.lit(v) for c, v in hr.CONSTANT_FIELDS]),
    }


# What each check expects, and where to fix a failure.
CHECK_TEXT = {
    "dq_row_count": ("typed row count equals the expected control count",
                     "compare the delivered extracts with the declared row totals"),
    "dq_layer_parity": ("Gold has exactly as many rows as the typed layer",
                        "the Gold enrichment step; it must neither add nor drop rows"),
    "dq_required_fields": ("no required field is NULL",
                           "the source extract or the integer parsing of the typed layer"),
    "dq_unique_key": ("each employee number occurs on exactly one row",
                      "deduplicate the extract or merge corrections into current employees"),
    "dq_duplicate_rows": ("no fully identical rows over the 35 source fields",
                          "remove files landed twice and repeated lines"),
    "dq_attrition_domain": ("attrition is exactly Yes or No",
                            "standardise attrition values in the source extract"),
    "dq_overtime_domain": ("overtime is exactly Yes or No",
                           "standardise overtime values in the source extract"),
    "dq_survey_range": ("survey scales lie between 1 and 4",
                        "survey scale codes in the source extract"),
    "dq_performance_domain": ("performance rating is 3 or 4",
                              "performance rating codes in the source extract"),
    "dq_non_negative": ("ages, distances, income and year counts are not negative",
                        "numeric fields in the source extract"),
    "dq_tenure_within_career": ("company tenure does not exceed total working years",
                                "tenure fields in the source extract"),
    "dq_durations_within_tenure": ("role, promotion and manager durations fit within company tenure",
                                   "duration fields in the source extract"),
    "dq_constant_fields": ("employee count is 1, over 18 is Y and standard hours are 80",
                           "constant fields in the source extract"),
    "dq_control_total": ("leaver rows equal the expected control total",
                         "compare attrition values with the declared leaver totals"),
    "dq_factor_range": ("descriptive factor count lies between 0 and 7",
                        "the descriptive factor score in the Gold step"),
    "dq_non_predictive": ("the descriptive indicator is never marked predictive",
                          "the descriptive factor score in the Gold step"),
    "dq_drivers_not_empty": ("the attrition drivers table has rows",
                             "the attrition drivers step and its Gold input"),
}

CHECK_ORDER = tuple(CHECK_TEXT)
# Checks that are row rules of the typed layer, in report order.
ROW_CHECKS = (
    "dq_required_fields", "dq_attrition_domain", "dq_overtime_domain", "dq_survey_range",
    "dq_performance_domain", "dq_non_negative", "dq_tenure_within_career",
    "dq_durations_within_tenure", "dq_constant_fields",
)


def expected_totals(files: DataFrame) -> DataFrame:
    """Control totals declared by the senders: one row, expected_rows and expected_leavers."""
    return files.agg(
        F.coalesce(F.sum("declared_rows"), F.lit(0)).cast("long").alias("expected_rows"),
        F.coalesce(F.sum("declared_leavers"), F.lit(0)).cast("long").alias("expected_leavers"),
    )


def fixed_totals(spark, expected_rows: int, expected_leavers: int) -> DataFrame:
    """Control totals given by the caller, as the same one-row frame."""
    return spark.range(1).select(F.lit(expected_rows).cast("long").alias("expected_rows"),
                                 F.lit(expected_leavers).cast("long").alias("expected_leavers"))


def typed_totals(typed: DataFrame) -> DataFrame:
    """One pass over the typed layer: row count, every row rule and leavers."""
    return typed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(rule).alias(name) for name, rule in row_rules().items()],
        F.count_if(F.col("attrition") == hr.YES).alias("leavers"),
    )


def key_surplus(typed: DataFrame) -> DataFrame:
    """Rows minus distinct employee numbers, NULL being one: one row.  Only the numbers are shuffled."""
    keys = typed.groupBy(hr.KEY).agg(F.count(F.lit(1)).alias("n"))
    return keys.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus"))


def duplicate_surplus(typed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Rows minus distinct rows over the 35 source fields (NULL equal to NULL): one row.

    Equal rows have equal employee numbers, so if the ``repeated`` numbers are known, only their rows and
    those without a number are compared.
    """
    if repeated is not None:
        typed = mark_repeated(typed, "_several", repeated=repeated).where(F.col("_several") | F.col(hr.KEY).isNull())
    versions = typed.groupBy(*row_hashes(hr.FIELDS)).agg(F.count(F.lit(1)).alias("n"))
    return versions.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus"))


def both_surpluses(typed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """:func:`key_surplus` and :func:`duplicate_surplus` from one scan: one row, keys and rows."""
    if repeated is not None:
        typed = mark_repeated(typed, "_several", repeated=repeated).where(F.col("_several") | F.col(hr.KEY).isNull())
    versions = typed.groupBy(hr.KEY, *row_hashes(hr.FIELDS)).agg(F.count(F.lit(1)).alias("n"))
    keys = versions.groupBy(hr.KEY).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    return keys.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("keys"),
                    F.coalesce(F.sum(F.col("n") - F.col("versions")), F.lit(0)).alias("rows"))


def gold_totals(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(~F.col("descriptive_factor_count").between(0, 7), F.lit(False)))
        .alias("dq_factor_range"),
        F.count_if(F.coalesce(F.col("descriptive_indicator_is_predictive"), F.lit(False)))
        .alias("dq_non_predictive"),
    )


def _values(totals: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """The one row of ``totals`` as rows (check_name, value)."""
    return totals.select(F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), value.cast("long").alias("value"))
                                            for name, value in values.items()])))


def check_results(typed: DataFrame, gold: DataFrame | None = None, drivers: DataFrame | None = None,
                  expected: DataFrame | None = None, only: tuple[str, ...] | None = None,
                  repeated: DataFrame | None = None) -> DataFrame:
    """check_name, status, failed_rows_or_delta for the requested checks (all by default).

    Each table is reduced to one row of totals (the typed table to two, as
    repeated keys and rows need a grouping of their own).  A check that compares two
    tables adds one total and subtracts the other.
    """
    wanted = only or CHECK_ORDER
    sources = [(typed_totals(typed), {
        **{name: F.col(name) for name in ROW_CHECKS},
        **({"dq_row_count": F.col("rows"), "dq_control_total": F.col("leavers")} if expected is not None else {}),
        **({"dq_layer_parity": F.col("rows")} if gold is not None else {})})]
    if {"dq_unique_key", "dq_duplicate_rows"} <= set(wanted):
        sources.append((both_surpluses(typed, repeated), {"dq_unique_key": F.col("keys"), "dq_duplicate_rows": F.col("rows")}))
    else:
        sources.append((key_surplus(typed), {"dq_unique_key": F.col("surplus")}))
        sources.append((duplicate_surplus(typed, repeated), {"dq_duplicate_rows": F.col("surplus")}))
    if expected is not None:
        sources.append((expected, {"dq_row_count": -F.col("expected_rows"), "dq_control_total": -F.col("expected_leavers")}))
    if gold is not None:
        sources.append((gold_totals(gold), {"dq_layer_parity": -F.col("rows"), "dq_factor_range": F.col("dq_factor_range"),
                                            "dq_non_predictive": F.col("dq_non_predictive")}))
    if drivers is not None:
        sources.append((drivers.limit(1).agg(F.count(F.lit(1)).alias("found")), {"dq_drivers_not_empty": 1 - F.col("found")}))
    missing = set(wanted).difference(*[values for _, values in sources])
    if missing:
        raise ValueError(f"inputs missing for checks {sorted(missing)}")
    asked = [(totals, {n: v for n, v in values.items() if n in wanted}) for totals, values in sources]
    parts = [_values(totals, values) for totals, values in asked if values]
    found = reduce(DataFrame.unionByName, parts).groupBy("check_name").agg(F.abs(F.sum("value")).alias("failed_rows_or_delta"))
    status = F.when(F.col("failed_rows_or_delta") == 0, F.lit(PASS)).otherwise(F.lit(FAIL))
    return found.select("check_name", status.alias("status"), "failed_rows_or_delta")


def quality_report(results: DataFrame, checked_at: _dt.datetime | None = None,
                   text: Mapping[str, tuple[str, str]] = CHECK_TEXT) -> DataFrame:
    """The stored report: results plus expectation, where_to_fix, model_status, checked_at.

    model_status is FAIL on every row when any check fails.  The window spans
    the report's handful of rows (one per check), never data rows.
    """
    stamp = checked_at or _dt.datetime.now(_dt.timezone.utc)
    expectation = F.create_map(*[x for k, (e, _) in text.items() for x in (F.lit(k), F.lit(e))])
    where = F.create_map(*[x for k, (_, w) in text.items() for x in (F.lit(k), F.lit(w))])
    everything = Window.partitionBy(F.lit(1))
    any_fail = F.max((F.col("status") == FAIL).cast("int")).over(everything)
    return results.select(
        "check_name", "status", "failed_rows_or_delta",
        F.coalesce(expectation[F.col("check_name")], F.lit("check passes at 0")).alias("expectation"),
        F.coalesce(where[F.col("check_name")], F.lit("the stage that builds the checked table"))
        .alias("where_to_fix"),
        F.when(any_fail == 1, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("model_status"),
        F.lit(stamp).cast("timestamp").alias("checked_at"),
    )


class QualityGateFailed(RuntimeError):
    """Raised after the report is stored when at least one check failed."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def failing_checks(report: DataFrame) -> list[str]:
    """Names of failing checks (a handful of rows); raises when the report is empty."""
    rows = report.select("check_name", "status").collect()
    if not rows:
        raise QualityGateFailed("the quality report is empty; run the checks first", report)
    return sorted(r.check_name for r in rows if r.status != PASS)


def require_pass(report: DataFrame) -> None:
    """Fail when the report is empty or any check failed."""
    failed = failing_checks(report)
    if failed:
        raise QualityGateFailed(f"data quality checks failed: {failed}", report)


def quality_status(report: DataFrame) -> DataFrame:
    """The report ordered by status (FAIL first), then check name."""
    return report.orderBy(F.asc("status"), F.asc("check_name"))


def quarantine_reasons(typed: DataFrame, raw_text: Mapping[str, Column] | None = None) -> Column:
    """Sorted array of failed row rules, plus ``cast_failure`` when numeric text did not parse.

    ``raw_text`` maps each numeric field to its raw text column; a field is a
    cast failure when it is NULL although its text, without surrounding white
    space, is non-empty.
    """
    rules = row_rules()
    reasons = [F.when(rule, F.lit(name)) for name, rule in sorted(rules.items())]
    if raw_text:
        bad_cast = _any([F.col(f).isNull() & (F.length(F.regexp_replace(t, _OUTER_BLANKS, "")) > 0)
                         for f, t in raw_text.items()])
        reasons.append(F.when(bad_cast, F.lit("cast_failure")))
    return F.array_sort(F.filter(F.array(*reasons), lambda x: x.isNotNull()))
