"""Reviews of how groups of employees are treated and shown: fairness among peers, privacy of selections and of shared totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.operators.segments import count_segments, profiles

PEERS = ("job_role", "job_level")
ATTRIBUTES = ("gender", "marital_status", "age_band")
OUTCOMES = ("attrition_flag", "monthly_income", "percent_salary_hike", "years_since_last_promotion", "training_times_last_year")
SLICERS = ("department", "job_role", "gender", "age_band")


def fairness(gold: DataFrame, attributes: Sequence[str] = ATTRIBUTES, outcomes: Sequence[str] = OUTCOMES,
             peers: Sequence[str] = PEERS) -> DataFrame:
    """Per attribute, group and outcome: the group's mean outcome and the mean that peers in the same jobs have.

    One scan reduces the rows to sums per job and combination of attributes;
    peers' means and group means are both added up from these.  Groups of one
    attribute have the same total of actual and of expected outcomes.
    """
    cells = gold.groupBy(*peers, *attributes).agg(
        *[F.sum(F.col(o).cast("double")).alias(f"sum_{o}") for o in outcomes], *[F.count(o).alias(f"n_{o}") for o in outcomes])
    job = Window.partitionBy(*peers)
    cells = cells.withColumns({f"peer_{o}": F.try_divide(F.sum(f"sum_{o}").over(job), F.sum(f"n_{o}").over(job)) for o in outcomes})
    figures = F.array(*[F.struct(F.lit(o).alias("outcome"), F.coalesce(f"sum_{o}", F.lit(0.0)).alias("actual"), F.col(f"n_{o}").alias("n"),
                                 F.col(f"peer_{o}").alias("peer_mean")) for o in outcomes])
    groups = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group_value")) for a in attributes])
    dealt = cells.select(*attributes, F.inline(figures)).select("outcome", "actual", "n", "peer_mean", F.inline(groups))
    added = dealt.groupBy("attribute", "group_value", "outcome").agg(
        F.sum("n").alias("row_count"), F.sum("actual").alias("actual"),
        F.sum(F.col("n") * F.coalesce("peer_mean", F.lit(0.0))).alias("expected"))
    return added.select("attribute", "group_value", "outcome", "row_count", F.try_divide("actual", "row_count").alias("actual_mean"),
                        F.try_divide("expected", "row_count").alias("expected_mean"))


def revealing_selections(gold: DataFrame, fields: Sequence[str] = SLICERS, fewer_than: int = hr.MIN_SEGMENT_SIZE) -> DataFrame:
    """Every selection of one value in some of ``fields`` that covers employees, but fewer than ``fewer_than``.

    NULL means that a field is left open; rows without a value are in no
    selection of that field.  ``same_outcome`` tells that all covered rows have one
    attrition value, so that the selection gives away who left.
    """
    found = profiles(gold, [*fields, "attrition"])
    picks = []
    for mask in range(1, 1 << len(fields)):
        chosen = [f for i, f in enumerate(fields) if mask >> i & 1]
        complete = F.lit(True)
        for f in chosen:
            complete = complete & F.col(f).isNotNull()
        picks.append(F.when(complete, F.struct(*[(F.col(f) if f in chosen else F.lit(None).cast("string")).alias(f) for f in fields])))
    outcome = F.xxhash64("attrition").alias("outcome")  # a number, so that its least and most merge before the shuffle
    dealt = found.select("alone", "who", "row_count", outcome, F.explode(F.array_compact(F.array(*picks))).alias("pick")).select(
        "alone", "who", "row_count", "outcome", "pick.*")
    counted = count_segments(dealt, fields, more={"least_outcome": F.min("outcome"), "most_outcome": F.max("outcome")},
                             again={"least_outcome": F.min("least_outcome"), "most_outcome": F.max("most_outcome")})
    return counted.where(F.col("headcount").between(1, fewer_than - 1)).select(
        *fields, "headcount", (F.col("least_outcome") == F.col("most_outcome")).alias("same_outcome"))


def shareable_summary(people: DataFrame, least: int = hr.MIN_SEGMENT_SIZE) -> DataFrame:
    """Attrition of the company, each department and each job role in it, without figures that reveal fewer than ``least`` people.

    ``people`` holds one row per employee.  Small groups are hidden, and so is
    the next larger one where the hidden groups of a total would add up to less
    than ``least``: nobody can then subtract the visible parts from their total.
    A hidden department hides its job roles.  Hidden groups keep a row without figures.
    """
    roles = people.groupBy("department", "job_role").agg(F.count("*").alias("headcount"), F.count_if(F.col("attrition") == hr.YES).alias("attritions"))
    add_up = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("headcount", "attritions")]
    no_name = F.lit(None).cast("string")

    def hidden(*within: str, name: str) -> Column:
        smaller = Window.partitionBy(*within).orderBy("headcount", name).rowsBetween(Window.unboundedPreceding, -1)
        return (F.col("headcount") < least) | F.coalesce(F.sum("headcount").over(smaller).between(1, least - 1), F.lit(False))

    company = roles.agg(*add_up).select(F.lit("company").alias("level"), no_name.alias("department"), no_name.alias("job_role"),
                                        (F.col("headcount") < least).alias("hidden"), "headcount", "attritions")
    departments = roles.groupBy("department").agg(*add_up).select(
        F.lit("department").alias("level"), "department", no_name.alias("job_role"), hidden(name="department").alias("hidden"), "headcount", "attritions")
    closed = departments.select(F.col("department").alias("_department"), F.col("hidden").alias("_closed"))
    inside = roles.join(closed, F.col("department").eqNullSafe(F.col("_department"))).select(
        F.lit("job_role").alias("level"), "department", "job_role", (F.col("_closed") | hidden("department", name="job_role")).alias("hidden"),
        "headcount", "attritions")
    shown = lambda value: F.when(~F.col("hidden"), value)
    return company.unionByName(departments).unionByName(inside).select(
        "level", "department", "job_role", "hidden", shown(F.col("headcount")).alias("headcount"), shown(F.col("attritions")).alias("attritions"),
        shown(F.col("attritions") / F.col("headcount")).alias("attrition_rate"))
