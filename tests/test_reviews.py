"""Standard spellings, dashboards under saved views, measures under slicers, and publishing a clean workforce."""

from __future__ import annotations

import tempfile
from collections import Counter

import duckdb
import pytest
import regex
from workpulse.operators import groups, measures
from workpulse.plans import jobs


def test_rows_of_an_employee_meet_before_the_views(spark, small_dir):
    plan = jobs.saved_view_dashboards(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(who#" in plan


def test_a_condition_replaces_a_slicer_on_its_column(spark):
    rows = [(1, "Yes", "Yes", 1, "3. Elevated"), (2, "Yes", "No", 4, "1. Low"), (3, "No", "Yes", 2, "1. Low"), (4, "No", "No", 3, "1. Low"),
            (5, "No", "No", 4, "3. Elevated")]
    gold = spark.createDataFrame(rows, "employee_number int, attrition string, over_time string, job_satisfaction int, descriptive_factor_band string")

    def value(measure: str, column: str, selected: object) -> float | None:
        return measures.evaluate(gold, [measure], filters={column: [selected]}).first()[0]

    assert value("attritions", "attrition", "No") == 2
    assert value("retained_employees", "attrition", "Yes") == 3
    assert value("attrition_rate", "attrition", "No") == pytest.approx(2 / 3)        # two leavers to the three selected
    assert value("retention_rate", "attrition", "Yes") == pytest.approx(3 / 2)
    assert value("overtime_attrition_rate", "over_time", "No") == 0.5
    assert value("overtime_attrition_rate", "attrition", "No") == 1.0
    assert value("non_overtime_attrition_rate", "over_time", "Yes") == pytest.approx(1 / 3)
    assert value("overtime_attrition_gap", "over_time", "Yes") == pytest.approx(1 / 2 - 1 / 3)
    assert value("low_satisfaction_employees", "job_satisfaction", 4) == 2
    assert value("low_satisfaction_rate", "job_satisfaction", 4) == 1.0
    assert value("elevated_employees", "descriptive_factor_band", "1. Low") == 2
    assert value("elevated_rate", "descriptive_factor_band", "1. Low") == pytest.approx(2 / 3)
    grouped = measures.evaluate(gold, ["headcount", "attritions"], by=["attrition"]).collect()
    assert sorted(map(tuple, grouped)) == [("No", 3, 2), ("Yes", 2, 2)]


def plain_summary(people: list[tuple], least: int = 25) -> set[tuple]:
    """Hide groups one at a time, as a person with a list of totals would."""
    def hide(sizes: dict) -> set:
        gone = {g for g, n in sizes.items() if n < least}
        for group in sorted(sizes.keys() - gone, key=lambda g: (sizes[g], g)):
            if 1 <= sum(sizes[g] for g in gone) < least:
                gone.add(group)
        return gone

    def row(level: str, department: str | None, role: str | None, hidden: bool, inside: list) -> tuple:
        left = sum(p[2] == "Yes" for p in inside)
        return level, department, role, hidden, *((None,) * 3 if hidden else (len(inside), left, left / len(inside)))

    closed = hide(Counter(p[0] for p in people))
    found = {row("company", None, None, len(people) < least, people)}
    for department in {p[0] for p in people}:
        members = [p for p in people if p[0] == department]
        found.add(row("department", department, None, department in closed, members))
        gone = hide(Counter(p[1] for p in members))
        found |= {row("job_role", department, r, department in closed or r in gone, [p for p in members if p[1] == r]) for r in {p[1] for p in members}}
    return found


def test_shared_totals_give_no_small_group_away(spark, small_dir, odd_dir):
    sizes = {("A", "x"): 30, ("A", "y"): 30, ("A", "z"): 10, ("A", "w"): 90, ("B", "x"): 24, ("C", "x"): 40, ("C", "é"): 13, ("C", "y"): 12,
             ("D", "x"): 20, ("D", "y"): 20, ("E", "only"): 300}
    made_up = [(*group, "Yes" if i % 3 == 0 else "No") for group, n in sizes.items() for i in range(n)]
    schema = "department string, job_role string, attrition string"
    found = {tuple(r) for r in groups.shareable_summary(spark.createDataFrame(made_up, schema)).collect()}
    assert found == plain_summary(made_up)
    assert {r[1:3] for r in found if r[3]} == {("A", "z"), ("A", "x"), ("B", None), ("B", "x"), ("C", "é"), ("C", "y"), ("D", None), ("D", "x"), ("D", "y")}
    assert [tuple(r) for r in groups.shareable_summary(spark.createDataFrame([], schema)).collect()] == [("company", None, None, True, None, None, None)]
    for folder in (small_dir, odd_dir):
        found = [tuple(r) for r in jobs.privacy_safe_summary(spark, folder).collect()]
        people = jobs.clean_store(spark, folder).read("typed").select("department", "job_role", "attrition").collect()
        assert len(found) == len(set(found)) and set(found) == plain_summary(list(map(tuple, people)))
