"""Intermediate tables that outlive executors: Parquet under the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from workpulse.sources.workspace import checkpoint_dir


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder name under the session's shared checkpoint directory that nothing has used."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint directory and return the table read back.

    Cuts the lineage: later steps read files that every executor reaches, so
    a lost executor costs its running tasks only.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
