"""Lazy builders of the typed and Gold layers straight from the source tables.

Analytic jobs build Gold as one lazy plan from the delivered lines, so
Catalyst prunes the scan to the columns a query touches and fuses landing,
typing and enrichment into the scan stage.  Lineage columns need a lookup of
the file list and are only added where a job returns them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from workpulse.operators.drivers import attrition_drivers
from workpulse.operators.features import enrich
from workpulse.operators.ingest import land, typed_rows
from workpulse.sources import tables


def raw_layer(spark: SparkSession, source_dir: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    return land(tables.extract_rows(spark, source_dir), tables.extract_files(spark, source_dir), loaded_at)


def typed_layer(spark: SparkSession, source_dir: str, lineage: bool = False,
                loaded_at: _dt.datetime | None = None) -> DataFrame:
    files = tables.extract_files(spark, source_dir) if lineage else None
    return typed_rows(tables.extract_rows(spark, source_dir), files, loaded_at)


def gold_layer(spark: SparkSession, source_dir: str, lineage: bool = False) -> DataFrame:
    return enrich(typed_layer(spark, source_dir, lineage))


def drivers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return attrition_drivers(gold_layer(spark, source_dir))
