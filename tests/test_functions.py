"""Column building blocks: names, strict parsing, trimming, bands, labels and the factor score."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.functions import band, label, snake_case, snake_case_all, strict_int, trim_spaces
from workpulse.operators.features import factor_columns


def test_snake_case_examples():
    assert snake_case("﻿Age") == "age"
    assert snake_case("Over18") == "over18"
    assert snake_case("YearsWithCurrManager") == "years_with_curr_manager"
    assert snake_case("HRCode") == "hrcode"
    assert snake_case("  Job Role ") == "job_role"
    assert [snake_case(f) for f in hr.SOURCE_FIELDS] == list(hr.FIELDS)


def test_snake_case_collision_is_an_error():
    with pytest.raises(ValueError, match="collide"):
        snake_case_all(["JobRole", "Job Role"])


def test_strict_int_rule(spark):
    cases = [(" 7 ", 7), ("+7", 7), ("007", 7), ("-5", -5), ("\t12\n", 12), ("2147483647", 2147483647),
             ("-2147483648", -2147483648), ("2147483648", None), ("3000000000", None), ("34.0", None),
             ("1e4", None), ("12,500", None), ("12500.50", None), ("abc", None), ("n/a", None),
             ("18%", None), ("5 km", None), ("E-12", None), ("", None), ("   ", None), (None, None),
             ("\x7f7", None), ("7\x7f", None), (" 7", None), (" 7", None), ("٣", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    got = [r.v for r in df.select(strict_int("s").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_trim_spaces_keeps_tabs_and_no_break_spaces(spark):
    rows = [("  Sales  ",), ("\tSales",), ("Sales ",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    assert [r.t for r in df.select(trim_spaces("s").alias("t")).collect()] == \
        ["Sales", "\tSales", "Sales ", "", None]


@pytest.mark.parametrize("column,target,rules,cases", [
    ("age", "age_band", hr.AGE_BANDS, [(24, "1. Under 25"), (25, "2. 25–34"), (34, "2. 25–34"),
                                       (35, "3. 35–44"), (44, "3. 35–44"), (45, "4. 45–54"),
                                       (54, "4. 45–54"), (55, "5. 55+"), (None, "5. 55+")]),
    ("years_at_company", "tenure_band", hr.TENURE_BANDS,
     [(0, "1. Under 1 year"), (1, "2. 1–2 years"), (2, "2. 1–2 years"), (3, "3. 3–5 years"),
      (5, "3. 3–5 years"), (6, "4. 6–10 years"), (10, "4. 6–10 years"), (11, "5. 11+ years"),
      (None, "5. 11+ years")]),
    ("monthly_income", "income_band", hr.INCOME_BANDS,
     [(2999, "1. Under 3,000"), (3000, "2. 3,000–4,999"), (4999, "2. 3,000–4,999"),
      (5000, "3. 5,000–9,999"), (9999, "3. 5,000–9,999"), (10000, "4. 10,000+"), (None, "4. 10,000+")]),
    ("distance_from_home", "distance_band", hr.DISTANCE_BANDS,
     [(0, "1. 1–5"), (5, "1. 1–5"), (6, "2. 6–10"), (10, "2. 6–10"), (11, "3. 11–20"),
      (20, "3. 11–20"), (21, "4. 21+"), (None, "4. 21+")]),
    ("years_since_last_promotion", "promotion_wait_band", hr.PROMOTION_WAIT_BANDS,
     [(-1, "2. 1–2 years"), (0, "1. Less than 1 year"), (1, "2. 1–2 years"), (2, "2. 1–2 years"),
      (3, "3. 3–5 years"), (5, "3. 3–5 years"), (6, "4. 6+ years"), (None, "4. 6+ years")]),
])
def test_band_edges(spark, column, target, rules, cases):
    df = spark.createDataFrame([(v,) for v, _ in cases], f"{column} int")
    assert [r.b for r in df.select(band(column, rules).alias("b")).collect()] == [b for _, b in cases]


def test_band_null_label(spark):
    df = spark.createDataFrame([(None,), (30,)], "age int")
    got = [r.b for r in df.select(band("age", hr.AGE_BANDS, null_label="Unknown").alias("b")).collect()]
    assert got == ["Unknown", "2. 25–34"]


def test_labels_cover_codes_0_to_6_and_null(spark):
    df = spark.createDataFrame([(c,) for c in [0, 1, 2, 3, 4, 5, 6, None]], "x int")
    for mapping in (hr.EDUCATION_LABELS, hr.FOUR_LEVEL_LABELS, hr.WORK_LIFE_LABELS, hr.PERFORMANCE_LABELS):
        got = [r.l for r in df.select(label("x", mapping).alias("l")).collect()]
        assert got == [mapping.get(c) for c in [0, 1, 2, 3, 4, 5, 6, None]]


def test_factor_score_all_flag_combinations(spark):
    # Made-up rows: one per combination of the seven factor conditions, plus all-NULL.
    combos = list(itertools.product([0, 1], repeat=7))
    rows = []
    for c in combos:
        rows.append(("Yes" if c[0] else "No", "Travel_Frequently" if c[1] else "Travel_Rarely",
                     2 if c[2] else 3, 1 if c[3] else 4, 2 if c[4] else 3, 0 if c[5] else 1,
                     11 if c[6] else 10))
    rows.append((None,) * 7)
    schema = ("over_time string, business_travel string, job_satisfaction int, work_life_balance int, "
              "environment_satisfaction int, stock_option_level int, distance_from_home int")
    df = spark.createDataFrame(rows, schema)
    cols = factor_columns()
    out = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    for c, r in zip(combos + [(0,) * 7], out):
        assert [r[f] for f in hr.FACTOR_FLAGS] == list(c)
        n = sum(c)
        assert r.descriptive_factor_count == n
        assert r.descriptive_factor_band == ("1. Low" if n <= 2 else "2. Moderate" if n <= 4 else "3. Elevated")
        assert r.descriptive_indicator_is_predictive is False


def test_case_matters_in_text_conditions(spark):
    df = spark.createDataFrame([("yes",), ("YES",), ("Yes",), (" Yes",)], "over_time string")
    got = [r.f for r in df.select(factor_columns()["factor_overtime"].alias("f")).collect()]
    assert got == [0, 0, 1, 0]
