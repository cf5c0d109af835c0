"""Measures, employee versions, the factor model and the refresh gate, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators import measures
from workpulse.operators.factor_model import attrition_factor_model, fit_logistic

# Made-up employees: (employee_number, attrition, over_time, department, job_satisfaction)
PEOPLE = [
    (1, "Yes", "Yes", "Sales", 1), (1, "No", "Yes", "Sales", 3),   # same employee, two rows
    (2, "No", "Yes", "Sales", 2), (3, "Yes", "No", "Sales", 4), (4, "No", "No", "R&D", 4),
    (5, "No", "No", "R&D", 1), (None, "Yes", "Yes", "R&D", 1),    # NULL key never counts
    (6, "No", None, None, None), (7, "yes", "No", "HR", 3),         # odd spelling, NULL group
]
SCHEMA = "employee_number int, attrition string, over_time string, department string, job_satisfaction int"


def _brute(rows, by, cond=lambda r: True):
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[i] for i in by), []).append(r)
    out = {}
    for k, rs in groups.items():
        ids = {r[0] for r in rs if cond(r) and r[0] is not None}
        out[k] = len(ids) or None
    return out


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(PEOPLE, SCHEMA).withColumn(
        "descriptive_factor_band", F.lit("1. Low"))


def test_blank_counts_and_rates_by_department(people):
    got = {r.department: r for r in measures.evaluate(
        people, ["headcount", "attritions", "attrition_rate"], by=["department"], drop_blank=False).collect()}
    heads = _brute(PEOPLE, [3])
    leavers = _brute(PEOPLE, [3], lambda r: r[1] == "Yes")
    for (dept,), h in heads.items():
        assert got[dept].headcount == h
        assert got[dept].attritions == leavers[(dept,)]
        expected = None if leavers[(dept,)] is None or h is None else leavers[(dept,)] / h
        assert got[dept].attrition_rate == expected
    assert got["HR"].attritions is None and got["HR"].attrition_rate is None


def test_overtime_rates_override_grouping_and_slicer(people):
    yes_rate = 1 / 2   # overtime rows: employees {1, 2} of whom 1 left (employee 1)
    no_rate = 1 / 4    # non-overtime rows: employees {3, 4, 5, 7}; 'yes' is not 'Yes' -> leavers {3}
    res = measures.evaluate(people, ["headcount", "overtime_employees", "overtime_attrition_rate",
                                     "non_overtime_attrition_rate", "overtime_attrition_gap"],
                            by=["over_time"]).collect()
    by_key = {r.over_time: r for r in res}
    for r in res:
        assert math.isclose(r.overtime_attrition_rate, yes_rate)
        assert math.isclose(r.non_overtime_attrition_rate, no_rate)
        assert math.isclose(r.overtime_attrition_gap, yes_rate - no_rate)
    assert by_key["No"].overtime_employees == by_key["Yes"].overtime_employees == 2
    sliced = measures.evaluate(people, ["attrition_rate", "overtime_attrition_rate"],
                               filters={"over_time": ["No"]}).collect()[0]
    assert math.isclose(sliced.overtime_attrition_rate, yes_rate)
    assert math.isclose(sliced.attrition_rate, 1 / 4)


def test_gap_with_one_blank_side(spark):
    rows = [(1, "No", "Yes", "Sales", 3), (2, "Yes", "No", "Sales", 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    r = measures.evaluate(df, ["overtime_attrition_gap"]).collect()[0]
    assert r.overtime_attrition_gap == -1.0


def test_unknown_measure(people):
    with pytest.raises(KeyError):
        measures.evaluate(people, ["no_such_measure"])


def _version_rows(spark):
    # Made-up deliveries: employee 10 corrected in a later file, employee 11 transferred.
    t1, t2, t3 = (dt.datetime(2026, 7, d) for d in (1, 2, 20))
    base = {f: None for f in hr.FIELDS}
    rows = []
    for emp, fid, line, when, income in [(10, 1, 2, t1, 100), (10, 3, 5, t3, 150), (11, 1, 3, t1, 200),
                                         (11, 2, 2, t2, 210), (12, 2, 3, t2, 300), (12, 2, 9, t2, 301)]:
        r = dict(base, employee_number=emp, monthly_income=income)
        rows.append(tuple(r[f] for f in hr.FIELDS) + (fid, 1, line, f"f{fid}.csv", when))
    schema = ", ".join(f"{f} {'string' if f in hr.TEXT_FIELDS else 'int'}" for f in hr.FIELDS)
    schema += ", file_id bigint, unit_id bigint, line_number int, source_file string, delivered_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_factor_model_solves_score_equations(spark):
    rng = np.random.default_rng(7)
    n = 4000
    x = rng.integers(0, 2, size=(n, 7))
    true = np.array([-2.0, 1.2, 0.6, 0.4, 0.3, 0.2, 0.5, 0.1])
    p = 1 / (1 + np.exp(-(true[0] + x @ true[1:])))
    y = (rng.random(n) < p).astype(int)
    rows = [tuple(int(v) for v in xi) + (int(yi), "Yes" if yi else "No") for xi, yi in zip(x, y)]
    schema = ", ".join(f"{f} int" for f in hr.FACTOR_FLAGS) + ", attrition_flag int, attrition string"
    df = spark.createDataFrame(rows, schema)
    out = {r.term: r for r in attrition_factor_model(spark, df).collect()}
    beta = np.array([out["intercept"].coefficient] + [out[f].coefficient for f in hr.FACTOR_FLAGS])
    design = np.hstack([np.ones((n, 1)), x])
    fitted = 1 / (1 + np.exp(-(design @ beta)))
    assert np.max(np.abs(design.T @ (y - fitted))) < 1e-6    # the MLE's score equations
    assert math.isclose(out["factor_overtime"].odds_ratio, math.exp(out["factor_overtime"].coefficient))


def test_factor_model_without_maximum_gives_nulls():
    x = np.array([[1.0, 0.0], [1.0, 1.0]])
    assert fit_logistic(x, np.array([10.0, 10.0]), np.array([0.0, 10.0])) is None
