"""Streaming jobs: raw landing, running quality counts, current employees, unit attrition.

The source is a landing folder into which delivered extract files arrive as
Parquet files of extract lines (file_id, unit_id, line_number and the 35
source fields as text).  Each batch is a partition of its table, named for the
stream and the batch, so a batch that is replayed after a stop counts once and
several streams can add to one table.  The list of
delivered files is read anew for every batch, as files are listed while a
stream runs; a file that arrives before it is listed stops the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from workpulse import hr
from workpulse.functions import snake_case_all
from workpulse.operators import features, ingest, quality, versions
from workpulse.sources.store import LayerStore


def line_schema() -> T.StructType:
    """Schema of a landed extract line."""
    return T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("unit_id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        *[T.StructField(f, T.StringType()) for f in hr.SOURCE_FIELDS],
    ])


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Extract lines as a stream, oldest arrival first, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(line_schema())
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir)
            .withColumn("_arrival", F.col("_metadata.file_path")))


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity that Spark keeps with a stream's checkpoint: the same after a restart, another for a new stream."""
    return spark.read.json(f"{checkpoint}/metadata").first().id


class UnlistedFile(LookupError):
    """Lines arrived of a file that the list of delivered files does not have yet."""


def _listed(files: DataFrame, batch: DataFrame) -> DataFrame:
    """``files``, after making sure that it has every file of the batch."""
    unlisted = batch.select("file_id").distinct().join(files, "file_id", "left_anti").limit(10).collect()
    if unlisted:
        raise UnlistedFile(f"files arrived before they were listed: {sorted(r.file_id for r in unlisted)}")
    return files


def _check_arrivals(spark: SparkSession, batch: DataFrame) -> None:
    """Fail before writing when an arrived file's columns break the source-field contract."""
    arrived = [r._arrival for r in batch.select("_arrival").distinct().collect()]  # one row per arrived file
    with ThreadPoolExecutor(16) as pool:  # a look at one file is short, but mostly waiting
        for columns in pool.map(lambda path: spark.read.parquet(path).columns, arrived):
            ingest.check_columns(snake_case_all([c for c in columns if c not in hr.LINE_KEYS]))


def bronze_append(spark: SparkSession, landing_dir: str, files: Callable[[], DataFrame], store: LayerStore,
                  checkpoint: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append arriving lines to the table ``arrived_lines``.

    Each batch is checked against the column contract before anything is
    written, then landed with names, lineage and one load time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _check_arrivals(spark, batch)
        store.write_batch(ingest.land(batch.drop("_arrival"), _listed(files(), batch)), "arrived_lines", stream_id(spark, checkpoint), batch_id)

    stream = line_stream(spark, landing_dir, files_per_batch)
    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                  available_now)


def quality_counts(spark: SparkSession, landing_dir: str, store: LayerStore, checkpoint: str,
                   available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Running failure counts of the row rules, plus rows_seen.

    A batch is typed as it arrives and writes one total per check;
    :func:`quality_table` adds them up.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        totals = quality.typed_totals(ingest.type_fields(ingest.land(batch.drop("_arrival")))).select(F.col("rows").alias("rows_seen"), *quality.ROW_CHECKS)
        counts = totals.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failed_rows")) for c in totals.columns])))
        store.write_batch(counts, "running_quality_counts", stream_id(spark, checkpoint), batch_id)

    stream = line_stream(spark, landing_dir, files_per_batch)
    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                  available_now)


def quality_table(store: LayerStore) -> DataFrame:
    """check_name and failed_rows so far, over all streams."""
    return store.read_batches("running_quality_counts").groupBy("check_name").agg(F.sum("failed_rows").alias("failed_rows"))


def current_employees(spark: SparkSession, landing_dir: str, files: Callable[[], DataFrame], store: LayerStore,
                      checkpoint: str, available_now: bool = True,
                      files_per_batch: int = 1) -> StreamingQuery:
    """Keep the latest version of each employee while files arrive, in any order.

    A batch writes only its own employees; :func:`current_table` picks the
    latest version of each.  The choice does not depend on the order of
    arrival, so late files never let an older delivery win.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        typed = ingest.type_fields(ingest.land(batch.drop("_arrival")))
        incoming = versions.with_delivery(typed, _listed(files(), batch))
        store.write_batch(versions.latest_of_each(incoming), "arrived_employees", stream_id(spark, checkpoint), batch_id)

    stream = line_stream(spark, landing_dir, files_per_batch)
    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                  available_now)


def current_table(store: LayerStore) -> DataFrame:
    """The current record of every employee."""
    return versions.latest_versions(store.read_batches("arrived_employees"))


def unit_attrition(spark: SparkSession, landing_dir: str, files: Callable[[], DataFrame], store: LayerStore,
                   checkpoint: str, available_now: bool = True,
                   files_per_batch: int = 1) -> StreamingQuery:
    """Running rows, leavers and employees per unit and day of delivery (UTC).

    A batch writes its counts per unit, day and employee;
    :func:`unit_attrition_table` adds them up.  A file that arrives weeks late
    counts for its own day.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_seconds("delivered_at") / 86400).cast("int"))
        delivered = _listed(files(), batch).select("file_id", day.alias("delivery_date"))
        gold = features.enrich(ingest.type_fields(ingest.land(batch.drop("_arrival"))))
        counts = (gold.join(delivered, "file_id").groupBy("unit_id", "delivery_date", hr.KEY)
                  .agg(F.count(F.lit(1)).alias("row_count"), F.sum("attrition_flag").alias("attritions")))
        store.write_batch(counts, "unit_day_employees", stream_id(spark, checkpoint), batch_id)

    stream = line_stream(spark, landing_dir, files_per_batch)
    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                  available_now)


def unit_attrition_table(store: LayerStore) -> DataFrame:
    """unit_id, delivery_date, row_count, attritions and distinct employees so far."""
    return store.read_batches("unit_day_employees").groupBy("unit_id", "delivery_date").agg(
        F.sum("row_count").cast("long").alias("row_count"), F.sum("attritions").cast("long").alias("attritions"),
        F.count_distinct(hr.KEY).alias("employees"))
