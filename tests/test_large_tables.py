"""What is shuffled, and how it is dealt out, as tables grow."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators import aggregates as A
from workpulse.operators import drivers, quality, repeats, segments
from workpulse.plans import jobs, layers
from workpulse.sources import tables
from workpulse.sources.store import LayerStore


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_landed_without_a_shuffle(spark, small_dir, monkeypatch):
    plans, write = [], LayerStore.write
    monkeypatch.setattr(LayerStore, "write", lambda self, df, *names: plans.append(_plan(df)) or write(self, df, *names))
    jobs.bronze_ingest(spark, small_dir)
    assert len(plans) == 1 and "Rebalance" not in plans[0] and "hashpartitioning" not in plans[0]


def test_row_rules_are_counted_without_a_shuffle_by_employee(spark, small_dir):
    typed = layers.typed_layer(spark, small_dir)
    assert "hashpartitioning" not in _plan(quality.typed_totals(typed))
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (None,)], f"{hr.KEY} int")
    assert quality.key_surplus(keys).first().surplus == 3


def test_single_rows_are_not_gathered_by_employee(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "a"), (3, "a"), (None, "a")], f"{hr.KEY} int, department string")
    found = segments.profiles(rows, ["department"])
    assert "Window" not in _plan(found)
    got = {r.department: (r.headcount, r.row_count) for r in segments.count_segments(found, ["department"]).collect()}
    assert got == {"a": (3, 5), "b": (1, 1)}


def test_repeated_numbers_are_marked(spark):
    numbers = [0, 1, -1, 63, 64, 2047, 2048, -2048, 2**31 - 1, -2**31]
    rows = spark.createDataFrame([(n,) for n in [*numbers, *numbers[::2], 5, -5, 2049, None, None]], f"{hr.KEY} int")
    marked = {(r[0], r.again) for r in repeats.mark_repeated(rows, "again").collect()}
    assert marked == {(n, n in numbers[::2]) for n in [*numbers, 5, -5, 2049, None]}


def test_profiles_stay_in_place_when_many_numbers_repeat(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(segments.profiles(layers.gold_layer(spark, small_dir), ["department"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_saved_views_meet_cells_instead_of_rows(spark, small_dir):
    plan = _plan(jobs.saved_view_measures(spark, small_dir))
    assert not re.search(r"hashpartitioning\(view_id#\w+, employee_number#", plan)


def test_only_rows_of_repeated_numbers_are_compared(spark, small_dir):
    plan = _plan(jobs.duplicate_keys(spark, small_dir))
    assert re.search(r"Filter .*_words#", plan)


def test_pairs_of_categories_are_added_up_before_they_are_shuffled(spark):
    rows = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "x", 1), (1, "a", "y", 0), (2, "a", "x", 0), (3, None, "x", 1), (None, "a", "x", 0)],
                                 f"{hr.KEY} int, department string, job_role string, attrition_flag int")
    found = drivers.segment_pairs(rows, [("department", "department"), ("job role", "job_role")], min_headcount=1)
    assert not re.search(r"hashpartitioning\(dimension_1#\w+, category_1#\w+, dimension_2#\w+, category_2#\w+, who#", _plan(found))
    got = {(r.category_1, r.category_2): (r.headcount, r.attritions, r.attrition_rate, r.higher_single_rate) for r in found.collect()}
    assert got == {("a", "x"): (2, 2, 0.5, 0.6), ("a", "y"): (1, 0, 0.0, 0.4), (None, "x"): (1, 1, 1.0, 1.0)}


def test_known_repeats_spare_the_shuffle_of_employees(spark):
    rows = spark.createDataFrame([(1, "a", "Yes"), (1, "a", "No"), (1, "b", "No"), (2, "a", "Yes"), (None, "a", "Yes"), (None, "c", None)],
                                 f"{hr.KEY} int, department string, attrition string")
    known = repeats.repeated_numbers(rows).localCheckpoint()
    aggs = [A.rows("n"), A.distinct("people"), A.distinct("left", F.col("attrition") == hr.YES, blank=True)]
    found = A.summarize(rows, ["department"], aggs, repeated=known)
    assert not re.search(r"hashpartitioning\(department#\w+, employee_number#", _plan(found))
    assert {tuple(r) for r in found.collect()} == {("a", 4, 2, 2), ("b", 1, 1, None), ("c", 1, 0, None)}
    assert [tuple(r) for r in A.summarize(rows.limit(0), [], aggs, repeated=known).collect()] == [
        tuple(r) for r in A.summarize(rows.limit(0), [], aggs).collect()]


def test_only_rows_that_can_be_equal_are_compared(spark, small_dir):
    typed = layers.typed_layer(spark, small_dir)
    known = repeats.repeated_numbers(typed)
    assert re.search(r"Filter .*_words#", _plan(quality.duplicate_surplus(typed, known)))
    expected = (quality.key_surplus(typed).first().surplus, quality.duplicate_surplus(typed).first().surplus)
    assert tuple(quality.both_surpluses(typed, known).first()) == tuple(quality.both_surpluses(typed).first()) == expected
