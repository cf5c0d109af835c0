"""Reading the delivered source tables from a directory of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACT_ROWS = "employee_extract_rows"
EXTRACT_FILES = "extract_files"
BUSINESS_UNITS = "business_units"
REPORT_VIEWS = "report_views"
STAFF_LISTS = "staff_lists"
STAFF_LIST_ROWS = "staff_list_rows"
RETENTION_MEASURES = "retention_measures"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, ``<source_dir>/<name>.parquet``; scans are lazy and prunable."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def extract_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EXTRACT_ROWS)


def extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EXTRACT_FILES)


def business_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, BUSINESS_UNITS)


def report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, REPORT_VIEWS)
