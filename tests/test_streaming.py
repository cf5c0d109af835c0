"""Streams whose files are listed, or corrected, while they run."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from workpulse.sources import tables
from workpulse.sources.store import LayerStore
from workpulse.streaming import jobs as streams


@pytest.fixture()
def delivery(spark, small_dir):
    """A landing folder, a growing list of files, and a way to deliver one employee's line."""
    work = tempfile.mkdtemp(prefix="workpulse-stream-")
    template = tables.extract_rows(spark, small_dir).limit(1)
    listed = []

    def files():
        return spark.createDataFrame(listed, "file_id long, file_name string, delivered_at string").withColumn(
            "delivered_at", F.to_timestamp("delivered_at"))

    def deliver(file_id: int, income: int, delivered_at: str | None, drop: str | None = None) -> None:
        line = template.withColumns({"file_id": F.lit(file_id).cast("long"), "line_number": F.lit(2), "EmployeeNumber": F.lit("7"),
                                     "MonthlyIncome": F.lit(str(income))})
        (line.drop(drop) if drop else line).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        if delivered_at:
            listed.append((file_id, f"file{file_id}.csv", delivered_at))

    return work, files, deliver


def test_a_correction_listed_after_the_start_wins(spark, delivery):
    work, files, deliver = delivery
    store = LayerStore(spark, f"{work}/store")
    deliver(1, 100, "2026-07-01 12:00:00Z")
    query = streams.current_employees(spark, f"{work}/landing", files, store, f"{work}/checkpoint", available_now=False)
    try:
        query.processAllAvailable()
        assert streams.current_table(store).first().monthly_income == 100
        deliver(2, 200, "2026-08-01 12:00:00Z")
        deliver(3, 50, "2026-06-01 12:00:00Z")
    except Exception:
        query.stop()
        raise
    query.processAllAvailable()
    query.stop()
    assert [(r.monthly_income, r.source_file) for r in streams.current_table(store).collect()] == [(200, "file2.csv")]


def test_a_second_stream_adds_to_the_table(spark, delivery):
    work, files, deliver = delivery
    store = LayerStore(spark, f"{work}/store")
    deliver(1, 100, "2026-07-01 12:00:00Z")
    deliver(2, 200, "2026-08-01 12:00:00Z")
    for checkpoint in ("first", "second", "second"):     # the last one goes on where the second stopped
        streams.bronze_append(spark, f"{work}/landing", files, store, f"{work}/{checkpoint}").awaitTermination()
    assert sorted(r.file_id for r in store.read_batches("arrived_lines").collect()) == [1, 1, 2, 2]


def test_unlisted_files_and_wrong_columns_stop_the_stream(spark, delivery):
    work, files, deliver = delivery
    store = LayerStore(spark, f"{work}/store")
    deliver(1, 100, "2026-07-01 12:00:00Z", drop="Attrition")
    with pytest.raises(StreamingQueryException, match="missing="):
        streams.bronze_append(spark, f"{work}/landing", files, store, f"{work}/first").awaitTermination()
    with pytest.raises(StreamingQueryException, match="before they were listed"):
        streams.unit_attrition(spark, f"{work}/landing", lambda: files().where("file_id > 1"), store, f"{work}/second").awaitTermination()
    with pytest.raises(AnalysisException):
        store.read_batches("arrived_lines")


def test_days_are_utc_in_any_session(spark, delivery):
    work, files, deliver = delivery
    store = LayerStore(spark, f"{work}/store")
    deliver(1, 100, "2026-07-01 23:30:00Z")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        streams.unit_attrition(spark, f"{work}/landing", files, store, f"{work}/checkpoint").awaitTermination()
        row = streams.unit_attrition_table(store).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (str(row.delivery_date), row.row_count, row.employees) == ("2026-07-01", 1, 1)


def test_quality_counts_are_added_up_from_batches(spark, delivery):
    work, files, deliver = delivery
    store = LayerStore(spark, f"{work}/store")
    deliver(1, 100, None)
    deliver(2, -5, None)
    streams.quality_counts(spark, f"{work}/landing", store, f"{work}/checkpoint").awaitTermination()
    got = {r.check_name: r.failed_rows for r in streams.quality_table(store).collect()}
    assert (got["rows_seen"], got["dq_non_negative"]) == (2, 1)
    assert len(glob.glob(f"{store.batches_path('running_quality_counts')}/stream=*/batch=*")) == 2
    assert not os.path.exists(f"{work}/checkpoint/state")     # ten totals need no state in every partition
