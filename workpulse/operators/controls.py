"""Delivery controls, business-unit summaries and approximate unit headcounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators import aggregates as A


def extract_control_check(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Declared against landed row and leaver totals, per delivered file.

    Lines are counted per file first (map-side partial counts, a shuffle of
    one small record per file and partition), then matched to the file list.
    A file landed twice counts twice; a file without lines has zero counts.
    """
    landed = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.count_if(F.trim(F.col("Attrition")) == hr.YES).alias("actual_leavers"),
    )
    out = files.select("file_id", "file_name", "unit_id", "declared_rows", "declared_leavers") \
        .join(landed, "file_id", "left")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    actual_leavers = F.coalesce(F.col("actual_leavers"), F.lit(0)).cast("long")
    return out.select(
        "file_id", "file_name", "unit_id",
        F.col("declared_rows").cast("int").alias("declared_rows"), actual_rows.alias("actual_rows"),
        F.col("declared_leavers").cast("int").alias("declared_leavers"),
        actual_leavers.alias("actual_leavers"),
        (F.col("declared_rows") == actual_rows).alias("rows_match"),
        (F.col("declared_leavers") == actual_leavers).alias("leavers_match"),
    )


def unit_attrition_summary(gold: DataFrame, units: DataFrame) -> DataFrame:
    """Attrition per business unit against the company-wide rate.

    Units are aggregated first; the company rate is summed over the per-unit
    results (one row per unit), so no value is collected to the driver.
    """
    per_unit = A.summarize(gold, ["unit_id"], [
        A.rows("row_count"),
        A.distinct("headcount"),
        A.total("attritions", "attrition_flag"),
    ])
    everyone = Window.partitionBy(F.lit(1))
    company = F.try_divide(F.sum("attritions").over(everyone).cast("double"),
                           F.sum("row_count").over(everyone))
    rated = per_unit.select(
        "unit_id", "row_count", "headcount", "attritions",
        A.rate("attritions", "row_count").alias("attrition_rate"),
        company.alias("company_attrition_rate"),
    ).withColumn("attrition_lift", F.try_divide(F.col("attrition_rate"), F.col("company_attrition_rate")))
    named = rated.join(units.select("unit_id", "unit_code", "unit_name", "country_code"), "unit_id")
    return named.select("unit_id", "unit_code", "unit_name", "country_code", "row_count", "headcount",
                        "attritions", "attrition_rate", "company_attrition_rate", "attrition_lift")


def approx_unit_headcount(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct employees per unit (sketches merge map-side)."""
    return typed.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(hr.KEY, rsd).alias("approx_employees"),
    )
