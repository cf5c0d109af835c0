"""Monthly staff lists: attrition over time, and whether measures to keep staff worked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.functions import trim_spaces
from workpulse.operators import aggregates as A


def valid_lists(lists: DataFrame) -> DataFrame:
    """The lists that count: of several for one unit and month, the last delivered replaces the others."""
    last = Window.partitionBy("unit_id", "delivery_month").orderBy(F.desc("delivered_at"), F.desc("list_id"))
    return lists.withColumn("_place", F.row_number().over(last)).where("_place = 1").select("list_id", "unit_id", "delivery_month")


def listed_staff(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """Rows of valid lists with unit_id and delivery_month; a list landed twice still has its rows twice."""
    return rows.join(valid_lists(lists), "list_id").withColumns({c: trim_spaces(c) for c in ("department", "attrition")})


def attrition_by_month(rows: DataFrame, lists: DataFrame, measures: DataFrame) -> DataFrame:
    """Per department and month: distinct employees, leavers, their rate and the number of measures in force."""
    found = A.summarize(listed_staff(rows, lists), ["department", "delivery_month"],
                        [A.distinct("headcount"), A.distinct("attritions", F.col("attrition") == hr.YES)])
    begun = measures.select("measure_id", F.col("department").alias("_department"), "start_month")
    told = found.join(begun, (F.col("department") == F.col("_department")) & (F.col("start_month") <= F.col("delivery_month")), "left")
    return told.groupBy("department", "delivery_month", "headcount", "attritions").agg(F.count("measure_id").alias("measures_in_force")).select(
        "department", "delivery_month", "headcount", "attritions", A.rate("attritions", "headcount").alias("attrition_rate"), "measures_in_force")


def measure_effect(rows: DataFrame, lists: DataFrame, units: DataFrame, measures: DataFrame) -> DataFrame:
    """Per measure: attrition before and after its start, where it applies and in the same department elsewhere.

    Elsewhere means countries without any measure for that department.  The effect
    is the change where the measure applies less the change elsewhere.  Staff are
    added up per country, department and month first; measures meet only these sums.
    """
    staff = listed_staff(rows, lists).dropDuplicates(["list_id", hr.KEY]).join(units.select("unit_id", "country_code"), "unit_id")
    cells = staff.groupBy("country_code", "department", "delivery_month").agg(
        F.count("*").alias("n"), F.count_if(F.col("attrition") == hr.YES).alias("left"))
    place = ["country_code", "department"]
    covered = cells.join(measures.select("measure_id", "start_month", *place), place).withColumn("side", F.lit("covered"))
    elsewhere = cells.join(measures.select(*place).distinct(), place, "left_anti").join(
        measures.select("measure_id", "start_month", "department"), "department").withColumn("side", F.lit("comparison"))
    period = F.when(F.col("delivery_month") < F.col("start_month"), "before").otherwise("after")
    both = covered.unionByName(elsewhere).withColumn("part", F.concat_ws("_", "side", period))
    parts = [f"{side}_{when}" for side in ("covered", "comparison") for when in ("before", "after")]
    of = lambda part, column: F.sum(F.when(F.col("part") == part, F.col(column)))
    rated = both.groupBy("measure_id").agg(
        F.sum(F.when(F.col("side") == "covered", F.col("n"))).alias("staff_months"),
        *[F.try_divide(of(p, "left").cast("double"), of(p, "n")).alias(f"{p}_rate") for p in parts])
    change = lambda side: F.col(f"{side}_after_rate") - F.col(f"{side}_before_rate")
    return measures.select("measure_id").join(rated, "measure_id", "left").select(
        "measure_id", F.coalesce("staff_months", F.lit(0).cast("long")).alias("staff_months"), *[f"{p}_rate" for p in parts],
        (change("covered") - change("comparison")).alias("effect"))


def retention_curve(current: DataFrame) -> DataFrame:
    """Per job role and years at the company: employees who got that far, leavers, and the share staying longer.

    The share is the Kaplan-Meier estimate, which counts those still employed as
    having stayed at least as long as they have.
    """
    known = current.where(F.col("attrition").isin(hr.YES, hr.NO) & (F.col("years_at_company") >= 0))
    years = known.groupBy("job_role", "years_at_company").agg(F.count("*").alias("n"), F.count_if(F.col("attrition") == hr.YES).alias("leavers"))
    role = Window.partitionBy("job_role")
    up_to = lambda order: role.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = years.withColumn("at_risk", F.sum("n").over(up_to(F.desc("years_at_company"))))
    stay = 1 - F.col("leavers") / F.col("at_risk")
    return at_risk.select("job_role", "years_at_company", "at_risk", "leavers",
                          F.product(stay).over(up_to(F.asc("years_at_company"))).alias("retention_rate"))
