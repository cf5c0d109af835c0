"""Dashboard datasets: the table behind each report visual, built from measures.

Each dataset is ``evaluate`` over Gold (or the drivers table) with a fixed
grouping and measure list; every one accepts slicer filters.  Matrices come
back in long form; :func:`wide` pivots one when a wide layout is wanted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators import aggregates as A
from workpulse.operators.measures import evaluate
from workpulse.operators.segments import merge_counted, profiles

# Dataset name -> (grouping columns, measures).
DATASETS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "v_overview_cards": ((), ("headcount", "attritions", "attrition_rate", "average_age",
                              "average_years_at_company")),
    "v_headcount_by_department": (("department",), ("headcount",)),
    "v_headcount_by_role": (("job_role",), ("headcount",)),
    "v_attritions_by_department": (("department",), ("headcount", "attritions")),
    "v_department_role_matrix": (("department", "job_role"), ("headcount",)),
    "v_overtime_cards": ((), ("attrition_rate", "overtime_attrition_rate",
                              "non_overtime_attrition_rate", "overtime_attrition_gap")),
    "v_rate_by_role": (("job_role",), ("attrition_rate",)),
    "v_rate_by_overtime": (("over_time",), ("attrition_rate",)),
    "v_rate_by_travel": (("business_travel",), ("attrition_rate",)),
    "v_age_tenure_matrix": (("age_band", "tenure_band"), ("attrition_rate",)),
    "v_experience_cards": ((), ("average_job_satisfaction", "average_environment_satisfaction",
                                "average_work_life_balance", "average_job_involvement")),
    "v_rate_by_job_satisfaction": (("job_satisfaction_label",), ("attrition_rate",)),
    "v_rate_by_work_life_balance": (("work_life_balance_label",), ("attrition_rate",)),
    "v_rate_by_environment": (("environment_satisfaction_label",), ("attrition_rate",)),
    "v_experience_matrix": (("job_satisfaction_label", "work_life_balance_label"),
                            ("headcount", "attrition_rate")),
    "v_factor_bands": (("descriptive_factor_band",), ("headcount", "attrition_rate")),
    "v_compensation_cards": ((), ("average_monthly_income", "average_salary_hike",
                                  "average_years_since_promotion", "average_years_at_company")),
    "v_income_by_role": (("job_role",), ("average_monthly_income",)),
    "v_income_by_level": (("job_level",), ("average_monthly_income",)),
    "v_income_against_rate": (("job_role",), ("average_monthly_income", "attrition_rate", "headcount")),
    "v_rate_by_income_band": (("income_band",), ("attrition_rate",)),
    "v_rate_by_promotion_wait": (("promotion_wait_band",), ("attrition_rate",)),
    "v_role_level_matrix": (("job_role", "job_level"), ("average_monthly_income",)),
    "v_key_results": ((), ("headcount", "attritions", "attrition_rate", "retention_rate",
                           "average_monthly_income", "average_job_satisfaction",
                           "average_work_life_balance", "average_years_at_company",
                           "average_training_sessions", "average_salary_hike")),
    "v_rate_by_department": (("department",), ("attrition_rate",)),
    "v_retained_against_left": (("attrition",), ("headcount",)),
    "v_role_career_profile": (("job_role",), ("average_monthly_income", "average_years_at_company",
                                              "average_training_sessions",
                                              "average_years_since_promotion", "attrition_rate")),
    "v_role_overtime_matrix": (("job_role", "over_time"), ("attrition_rate",)),
    "v_rate_by_age_band": (("age_band",), ("attrition_rate",)),
}


def dataset(gold: DataFrame, name: str, filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """The table behind one visual, under optional slicer filters."""
    by, measures = DATASETS[name]
    return evaluate(gold, measures, by=by, filters=filters)


def driver_lift(drivers: DataFrame, dimensions: Sequence[str] | None = None,
                min_headcount: int = hr.MIN_SEGMENT_SIZE) -> DataFrame:
    """Lift ranking data: mean lift per (dimension, category) over segments of enough employees.

    ``dimension`` stays a key because the same category text occurs in several
    dimensions.  Rows with NULL lift are left out.
    """
    rows = drivers.filter(F.col("headcount") >= min_headcount)
    filters = {"dimension": list(dimensions)} if dimensions else None
    return evaluate(rows, ["driver_attrition_lift"], by=["dimension", "category"], filters=filters)


def driver_table_measures(drivers: DataFrame) -> DataFrame:
    """The four driver-table measures per dimension (never summed across dimensions)."""
    return evaluate(drivers, ["driver_headcount", "driver_attritions", "driver_attrition_rate",
                              "driver_attrition_lift"], by=["dimension"], drop_blank=False)


def wide(long: DataFrame, rows: str, columns: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Pivot a long matrix into one column per value of ``columns``.

    Pass ``values`` to fix the column set and skip the extra job that finds it.
    """
    grouped = long.groupBy(rows)
    pivoted = grouped.pivot(columns, list(values)) if values is not None else grouped.pivot(columns)
    return pivoted.agg(F.first(value))


# Slicer fields of a saved view: (list column in the view, Gold column).
VIEW_FIELDS = (("departments", "department"), ("job_roles", "job_role"),
               ("genders", "gender"), ("age_bands", "age_band"))


OPEN = "_"  # stands for a field that a selection leaves open


def view_cells(cells: DataFrame, views: DataFrame) -> DataFrame:
    """``cells`` under every view that selects them, with its ``view_id``; matching is exact and NULL never matches.

    A view becomes the combinations of its listed values, so an equi-join finds its
    cells.  Cells are keyed once for each pattern of open fields among the views.
    """
    pattern = sum(F.when(F.col(values).isNull(), 1 << i).otherwise(0) for i, (values, _) in enumerate(VIEW_FIELDS))
    listed = views.select("view_id", pattern.alias("pattern"), *[v for v, _ in VIEW_FIELDS])
    for i, (values, _) in enumerate(VIEW_FIELDS):
        listed = listed.withColumn(f"k{i}", F.explode(F.coalesce(F.array_distinct(values), F.array(F.lit(OPEN)))))
    patterns = F.explode(F.sequence(F.lit(0), F.lit((1 << len(VIEW_FIELDS)) - 1))).alias("pattern")
    keyed = cells.select("*", patterns).join(F.broadcast(listed.select("pattern").distinct()), "pattern")  # 16 patterns at most
    for i, (_, column) in enumerate(VIEW_FIELDS):
        keyed = keyed.withColumn(f"k{i}", F.when(F.col("pattern").bitwiseAND(1 << i) != 0, OPEN).otherwise(F.col(column)))
    on = ["pattern", *[f"k{i}" for i in range(len(VIEW_FIELDS))]]
    return keyed.join(listed.select("view_id", *on), on).drop(*on)


def saved_view_measures(gold: DataFrame, views: DataFrame) -> DataFrame:
    """Headline measures for every saved slicer selection, one row per view.

    A view restricts each field to its list (NULL list: no restriction; a
    NULL value never matches; matching is exact).  Rows are first added up per
    combination of slicer values, so that only these few cells meet the views.
    """
    slicers = [column for _, column in VIEW_FIELDS]
    counts, sums = ["headcount", "attritions"], ["_income", "_incomes"]
    found = profiles(gold, [*slicers, "attrition"], {"_income": F.col("monthly_income").cast("long"),
                                                     "_incomes": F.col("monthly_income").isNotNull().cast("long")})
    one = F.when(F.col("who").isNull(), F.col("alone")).otherwise(1)
    left = F.coalesce(F.col("attrition") == hr.YES, F.lit(False)).cast("long")
    cells = merge_counted(found.select(*slicers, "who", one.alias("headcount"), (one * left).alias("attritions"), *sums), slicers, counts, sums)
    per_view = merge_counted(view_cells(cells, views), ["view_id"], counts, sums).groupBy("view_id").agg(
        *[F.nullif(F.sum(n), F.lit(0)).alias(n) for n in counts],
        F.try_divide(F.sum("_income").cast("double"), F.sum("_incomes")).alias("average_monthly_income"))
    return views.select("view_id", "view_name").join(per_view, "view_id", "left").select(
        "view_id", "view_name", "headcount", "attritions",
        A.rate("attritions", "headcount").alias("attrition_rate"), "average_monthly_income")
