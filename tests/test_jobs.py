"""Jobs on a few made-up lines, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from workpulse.operators import factor_model, ingest
from workpulse.plans import jobs
from workpulse.sources import tables

LINES = [  # file, line, employee, attrition, overtime, department, role, income
    (1, 2, "1", "Yes", "Yes", "Sales", "Rep", "1000"), (1, 3, "2", "No", "Yes", "Sales", "Rep", "2000"),
    (1, 4, "3", "No", "No", "Sales", "Lead", "n/a"), (1, 5, "4", "Yes", "No", None, "Lead", "4000"),
    (2, 2, "1", "No", "Yes", "Sales", "Rep", "1500"), (2, 2, "1", "No", "Yes", "Sales", "Rep", "1500")]


@pytest.fixture(scope="module")
def source(spark, small_dir):
    out = tempfile.mkdtemp(prefix="workpulse-jobs-")
    template = tables.extract_rows(spark, small_dir).limit(1).withColumns({
        "Age": F.lit("30"), "JobSatisfaction": F.lit("2"), "WorkLifeBalance": F.lit("3"), "YearsAtCompany": F.lit("1")})
    names = ["file_id", "line_number", "EmployeeNumber", "Attrition", "OverTime", "Department", "JobRole", "MonthlyIncome"]
    lines = spark.createDataFrame(LINES, ", ".join(f"{n} {'long' if n == 'file_id' else 'int' if n == 'line_number' else 'string'}" for n in names))
    rows = lines.crossJoin(template.drop(*names)).select(*template.columns)
    rows.write.parquet(f"{out}/employee_extract_rows.parquet")
    files = spark.createDataFrame([(1, 1, "a.csv", "full", "2026-07-01 10:00:00Z", 4, 2), (2, 1, "b.csv", "correction", "2026-08-01 10:00:00Z", 1, 0)],
                                  "file_id long, unit_id long, file_name string, kind string, delivered_at string, declared_rows int, declared_leavers int")
    files.withColumn("delivered_at", F.to_timestamp("delivered_at")).write.parquet(f"{out}/extract_files.parquet")
    return out


def rows_of(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_version_history(spark, source):
    assert rows_of(jobs.employee_version_history(spark, source), "employee_number", "version_number", "kind", "monthly_income", "source_file") == [
        (1, 1, "correction", 1500, "b.csv"), (1, 2, "full", 1000, "a.csv"), (2, 1, "full", 2000, "a.csv"), (3, 1, "full", None, "a.csv"),
        (4, 1, "full", 4000, "a.csv")]


def test_corrections_are_merged_alone(spark, source):
    found = jobs.current_employees_upsert(spark, source, file_ids=[1])
    assert sorted(rows_of(found, "employee_number", "monthly_income"), key=str) == [(1, 1000), (2, 2000), (3, None), (4, 4000)]
    assert dict(rows_of(jobs.current_employees_upsert(spark, source, file_ids=[2]), "employee_number", "monthly_income"))[1] == 1500
    assert dict(rows_of(jobs.current_employees_upsert(spark, source), "employee_number", "monthly_income"))[1] == 1500


def test_ranked_summary(spark, source):
    found = jobs.ranked_summary(spark, source).where("summary = 'department_summary'")
    assert rows_of(found, "dimension", "category", "headcount", "attritions", "ranked_value", "position") == [
        ("Department", None, 1, 1, 1.0, 1), ("Department", "Sales", 3, 1, 0.2, 2)]


def test_approximate_headcounts(spark, source):
    found = jobs.approx_driver_headcount_error(spark, source).where("dimension = 'Department'")
    assert sorted(rows_of(found, "category", "headcount", "approx_headcount", "relative_error"), key=str) == [("Sales", 3, 3, 0.0), (None, 1, 1, 0.0)]
    assert rows_of(jobs.approx_unit_headcount(spark, source), "row_count", "approx_employees") == [(6, 4)]
    assert all(r.approx_headcount == 4 for r in jobs.approx_headcount_by_dimension(spark, source).where("dimension = 'Age Band'").collect())


def test_overtime_replaces_its_own_grouping(spark, source):
    found = jobs.overtime_measures_by_overtime(spark, source).orderBy("over_time")
    assert rows_of(found, "over_time", "headcount", "overtime_employees", "overtime_rate", "attrition_rate", "overtime_attrition_rate") == [
        ("No", 2, 2, 1.0, 0.5, 0.5), ("Yes", 2, 2, 1.0, 0.5, 0.5)]


def test_measures_of_both_tables_and_slicers(spark, source):
    found = jobs.measure_evaluation_any_context(spark, source, ["driver_headcount", "driver_attrition_rate"], ["dimension"], {"dimension": ["Department"]})
    assert rows_of(found, "dimension", "driver_headcount", "driver_attrition_rate") == [("Department", 4, 0.5)]
    with pytest.raises(ValueError):
        jobs.measure_evaluation_any_context(spark, source, ["headcount", "driver_headcount"])
    assert rows_of(jobs.v_attritions_by_department(spark, source, {"department": ["Sales"]}), "department", "headcount", "attritions") == [("Sales", 3, 1)]
    assert rows_of(jobs.v_compensation_cards(spark, source, {"job_role": ["Lead"]}), "average_monthly_income") == [(4000.0,)]


def test_expected_totals(spark, source):
    assert jobs.dq_row_count(spark, source).first().failed_rows_or_delta == 1
    assert jobs.dq_row_count(spark, source, 6).first().status == "PASS"
    assert jobs.dq_control_total(spark, source, 5).first().failed_rows_or_delta == 3
    assert jobs.dq_duplicate_rows(spark, source).first().failed_rows_or_delta == 1


def test_quarantine_and_typed_layers_are_stored(spark, source):
    found = jobs.row_quarantine(spark, source)
    reasons = {(r.file_id, r.line_number): r.reasons for r in found.collect()}
    assert "cast_failure" in reasons[1, 4] and "dq_required_fields" in reasons[1, 5] and reasons[1, 4] == sorted(reasons[1, 4])
    store = jobs.layer_store(spark, source)
    assert store.read("clean_rows").count() + found.count() == 6
    assert jobs.silver_build(spark, source).count() == 6
    assert store.read("load_summary").first().employee_rows == 6
    assert [r.employee_number for r in jobs.first_employees(spark, source).collect()] == [1, 1, 1, 2, 3, 4]


def test_quality_status_lists_failures_first(spark, source):
    rows = jobs.quality_status(spark, source).collect()
    assert len(rows) == 17 and [(r.status, r.check_name) for r in rows] == sorted((r.status, r.check_name) for r in rows)


def test_load_time_with_another_machine_time_zone(spark, source):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        landed = ingest.land(tables.extract_rows(spark, source), tables.extract_files(spark, source))
        seconds = landed.select(F.unix_seconds("loaded_at")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert abs(seconds - dt.datetime.now(dt.timezone.utc).timestamp()) < 120


def test_fits_that_do_not_exist_or_do_not_converge():
    x = np.array([[1.0, 0.0], [1.0, 1.0]])
    rows = np.array([10.0, 10.0])
    fit = factor_model.fit_logistic(x, rows, np.array([2.0, 5.0]))
    assert np.allclose(fit, [np.log(0.25), -np.log(0.25)])
    assert factor_model.fit_logistic(x, rows, np.array([0.0, 10.0])) is None
    assert factor_model.fit_logistic(x, rows, np.array([3.0, 10.0])) is None
    assert factor_model.fit_logistic(np.ones((2, 2)), rows, np.array([2.0, 5.0])) is None
    with pytest.raises(factor_model.NotConverged):
        factor_model.fit_logistic(x, rows, np.array([2.0, 5.0]), max_steps=1)
