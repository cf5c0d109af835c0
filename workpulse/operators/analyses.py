"""The analysis queries over Gold and the drivers table: rounded, ordered result sets.

Rates are rounded to 4 places, means and lift to 2, half up on the shortest
decimal form of the value (Spark's ``round``).  Every ordering ends with the
group keys, so results are deterministic even when the ranked metric ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators import aggregates as A


def _core(rate_name: str = "attrition_rate", attritions_name: str | None = "attritions") -> list[A.Agg]:
    aggs = [A.distinct("headcount")]
    if attritions_name:
        aggs.append(A.total(attritions_name, "attrition_flag"))
    aggs.append(A.mean(rate_name, "attrition_flag"))
    return aggs


def _rounded(df: DataFrame, rates: Sequence[str], means: Sequence[str]) -> DataFrame:
    return df.withColumns({**{c: F.round(c, 4) for c in rates}, **{c: F.round(c, 2) for c in means}})


def _by_rate(keys: Sequence[str], rate: str = "attrition_rate") -> list[Column]:
    return [F.desc(rate), *[F.asc(k) for k in keys]]


def executive_kpis(gold: DataFrame) -> DataFrame:
    """Headline KPIs: headcount, leavers, stayers, rate (4 places) and five means (2 places)."""
    means = ["average_age", "average_monthly_income", "average_years_at_company",
             "average_job_satisfaction", "average_work_life_balance"]
    out = A.summarize(gold, [], [
        A.distinct("headcount"),
        A.total("attritions", "attrition_flag"),
        A.total("retained_employees", "retained_flag"),
        A.mean("attrition_rate", "attrition_flag"),
        A.mean("average_age", "age"),
        A.mean("average_monthly_income", "monthly_income"),
        A.mean("average_years_at_company", "years_at_company"),
        A.mean("average_job_satisfaction", "job_satisfaction"),
        A.mean("average_work_life_balance", "work_life_balance"),
    ])
    return _rounded(out, ["attrition_rate"], means)


def department_analysis(gold: DataFrame) -> DataFrame:
    """Per department: core figures, mean income and satisfaction, overtime share of rows."""
    keys = ["department"]
    out = A.summarize(gold, keys, [
        *_core(),
        A.mean("average_monthly_income", "monthly_income"),
        A.mean("average_job_satisfaction", "job_satisfaction"),
        A.count_if("_overtime_rows", F.col("over_time") == hr.YES),
        A.rows("_rows"),
    ]).withColumn("overtime_rate", A.rate("_overtime_rows", "_rows")).drop("_overtime_rows", "_rows")
    out = _rounded(out, ["attrition_rate", "overtime_rate"],
                   ["average_monthly_income", "average_job_satisfaction"])
    return out.orderBy(*_by_rate(keys))


def _segment(gold: DataFrame, keys: list[str], means: list[tuple[str, str]],
             order: str, rate_name: str = "attrition_rate",
             attritions_name: str | None = "attritions") -> DataFrame:
    out = A.summarize(gold, keys, [*_core(rate_name, attritions_name),
                                   *[A.mean(n, c) for n, c in means]])
    out = _rounded(out, [rate_name], [n for n, _ in means])
    if order == "rate":
        return out.orderBy(*_by_rate(keys, rate_name))
    return out.orderBy(*[F.asc(k) for k in keys])


def job_role_analysis(gold: DataFrame) -> DataFrame:
    return _segment(gold, ["job_role"], [("average_monthly_income", "monthly_income"),
                                         ("average_years_at_company", "years_at_company")], "rate")


def overtime_travel(gold: DataFrame) -> DataFrame:
    return _segment(gold, ["over_time", "business_travel"],
                    [("average_monthly_income", "monthly_income")], "rate")


def age_tenure_cohorts(gold: DataFrame) -> DataFrame:
    return _segment(gold, ["age_band", "tenure_band"],
                    [("average_monthly_income", "monthly_income")], "keys")


def employee_experience(gold: DataFrame) -> DataFrame:
    return _segment(gold, ["job_satisfaction_label", "work_life_balance_label"],
                    [("average_environment_satisfaction", "environment_satisfaction"),
                     ("average_job_involvement", "job_involvement")], "keys")


def compensation_career(gold: DataFrame) -> DataFrame:
    """Per job level and income band: headcount, pay and progression means, attrition rate."""
    keys = ["job_level", "income_band"]
    means = ["average_monthly_income", "average_salary_hike_pct", "average_years_since_promotion"]
    out = A.summarize(gold, keys, [
        A.distinct("headcount"),
        A.mean("average_monthly_income", "monthly_income"),
        A.mean("average_salary_hike_pct", "percent_salary_hike"),
        A.mean("average_years_since_promotion", "years_since_last_promotion"),
        A.mean("attrition_rate", "attrition_flag"),
    ])
    return _rounded(out, ["attrition_rate"], means).orderBy(*[F.asc(k) for k in keys])


def distance_stock_options(gold: DataFrame) -> DataFrame:
    return _segment(gold, ["distance_band", "stock_option_level"],
                    [("average_monthly_income", "monthly_income")], "rate")


def factor_band_analysis(gold: DataFrame) -> DataFrame:
    """Observed attrition and context means per descriptive factor band (not a prediction)."""
    return _segment(gold, ["descriptive_factor_band"],
                    [("average_monthly_income", "monthly_income"),
                     ("average_job_satisfaction", "job_satisfaction"),
                     ("average_work_life_balance", "work_life_balance")], "keys",
                    rate_name="observed_attrition_rate", attritions_name="observed_attritions")


def top_attrition_lifts(drivers: DataFrame, min_headcount: int = hr.MIN_SEGMENT_SIZE) -> DataFrame:
    """Segments of at least ``min_headcount`` employees, by rounded lift then headcount, descending."""
    return (
        drivers.filter(F.col("headcount") >= min_headcount)
        .select("dimension", "category", "headcount", "attritions",
                F.round("attrition_rate", 4).alias("attrition_rate"),
                F.round("attrition_lift", 2).alias("attrition_lift"))
        .orderBy(F.desc("attrition_lift"), F.desc("headcount"), F.asc("dimension"), F.asc("category"))
    )


def ranked_summary(drivers: DataFrame, departments: DataFrame, job_roles: DataFrame) -> DataFrame:
    """The three summaries in one list, each ranked on its own: drivers by lift, the others by attrition rate.

    Ties share a position; rows without a figure come last.
    """
    def part(summary: DataFrame, name: str, dimension: Column, category: str, figure: str) -> DataFrame:
        return summary.select(F.lit(name).alias("summary"), dimension.alias("dimension"), F.col(category).alias("category"),
                              "headcount", "attritions", "attrition_rate", F.col(figure).alias("ranked_value"))

    rows = (part(drivers, "attrition_drivers", F.col("dimension"), "category", "attrition_lift")
            .unionByName(part(departments, "department_summary", F.lit("Department"), "department", "attrition_rate"))
            .unionByName(part(job_roles, "job_role_summary", F.lit("Job Role"), "job_role", "attrition_rate")))
    highest_first = Window.partitionBy("summary").orderBy(F.desc_nulls_last("ranked_value"))
    return rows.withColumn("position", F.rank().over(highest_first).cast("long")).orderBy("summary", "position")


def first_rows(df: DataFrame, n: int = 20, key: str = hr.KEY) -> DataFrame:
    """The ``n`` rows with the lowest key, NULL first (a top-k, not a full sort)."""
    return df.orderBy(F.asc_nulls_first(key)).limit(n)


def sample_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look at raw data; only the count is deterministic."""
    return df.limit(n)
