"""Named measures, evaluated under any grouping and slicer selection.

A measure is a small formula over base aggregates: distinct-employee counts
under conditions, means over non-NULL values, or sums (for the drivers
table).  ``evaluate`` computes all base aggregates a request needs in as few
grouped passes as possible and combines them per group.

Conventions of dashboard measures:

* A count is of distinct non-NULL employee numbers among the rows it covers,
  and is NULL (blank), not 0, when it covers none.  A ratio with a NULL part
  is NULL.  Text conditions are exact and case-sensitive.
* A measure may override a column: its own condition on that column replaces
  any slicer on it, and when the column is a grouping column the measure is
  computed without it and joined back on the remaining keys (null-safe).
  So the overtime and non-overtime attrition rates are comparable on every row
  of a breakdown by overtime, and leavers are counted under a slicer on stayers.
* With a grouping, groups whose measures are all NULL are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse import hr
from workpulse.functions import compare
from workpulse.operators import aggregates as A


@dataclass(frozen=True)
class Base:
    """A base aggregate: distinct keys under conditions, a mean or a sum of a column."""

    kind: str
    column: str | None = None
    conditions: tuple = ()
    scale: float | None = None
    overrides: frozenset = frozenset()

    def agg(self, name: str) -> A.Agg:
        cond = None
        for column, op, value in self.conditions:
            c = compare(column, op, value)
            cond = c if cond is None else cond & c
        if self.kind == "distinct":
            return A.distinct(name, cond, blank=True)
        if self.kind == "mean":
            return A.mean(name, self.column, scale=self.scale)
        if self.kind == "sum":
            return A.total(name, self.column)
        raise ValueError(f"unknown base kind {self.kind!r}")


@dataclass(frozen=True)
class Measure:
    name: str
    bases: Mapping[str, Base]
    combine: Callable[[Mapping[str, Column]], Column]
    table: str = "gold"


def _count(*conditions) -> Base:
    """Employees under conditions, each of which replaces the context's own on its column."""
    return Base("distinct", conditions=conditions, overrides=frozenset(c for c, _, _ in conditions))


def _ratio(b: Mapping[str, Column]) -> Column:
    return F.try_divide(b["n"].cast("double"), b["d"])


def _single(b: Mapping[str, Column]) -> Column:
    return b["x"]


def _gap(b: Mapping[str, Column]) -> Column:
    yes = F.try_divide(b["ya"].cast("double"), b["yh"])
    no = F.try_divide(b["na"].cast("double"), b["nh"])
    return F.when(yes.isNull() & no.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(yes, F.lit(0.0)) - F.coalesce(no, F.lit(0.0)))


LEFT = ("attrition", "=", hr.YES)
STAYED = ("attrition", "=", hr.NO)
OVERTIME = ("over_time", "=", hr.YES)
NO_OVERTIME = ("over_time", "=", hr.NO)
LOW_SATISFACTION = ("job_satisfaction", "<=", 2)
ELEVATED = ("descriptive_factor_band", "=", hr.ELEVATED_BAND)


def _mean(column: str, scale: float | None = None) -> Mapping[str, Base]:
    return {"x": Base("mean", column, scale=scale)}


MEASURES: dict[str, Measure] = {m.name: m for m in [
    Measure("headcount", {"x": _count()}, _single),
    Measure("attritions", {"x": _count(LEFT)}, _single),
    Measure("retained_employees", {"x": _count(STAYED)}, _single),
    Measure("attrition_rate", {"n": _count(LEFT), "d": _count()}, _ratio),
    Measure("retention_rate", {"n": _count(STAYED), "d": _count()}, _ratio),
    Measure("average_age", _mean("age"), _single),
    Measure("average_monthly_income", _mean("monthly_income"), _single),
    Measure("average_years_at_company", _mean("years_at_company"), _single),
    Measure("average_job_satisfaction", _mean("job_satisfaction"), _single),
    Measure("average_environment_satisfaction", _mean("environment_satisfaction"), _single),
    Measure("average_work_life_balance", _mean("work_life_balance"), _single),
    Measure("average_job_involvement", _mean("job_involvement"), _single),
    Measure("average_distance_from_home", _mean("distance_from_home"), _single),
    Measure("overtime_employees", {"x": _count(OVERTIME)}, _single),
    Measure("overtime_rate", {"n": _count(OVERTIME), "d": _count()}, _ratio),
    Measure("overtime_attrition_rate", {"n": _count(LEFT, OVERTIME), "d": _count(OVERTIME)}, _ratio),
    Measure("non_overtime_attrition_rate", {"n": _count(LEFT, NO_OVERTIME), "d": _count(NO_OVERTIME)}, _ratio),
    Measure("overtime_attrition_gap",
            {"ya": _count(LEFT, OVERTIME), "yh": _count(OVERTIME),
             "na": _count(LEFT, NO_OVERTIME), "nh": _count(NO_OVERTIME)},
            _gap),
    Measure("low_satisfaction_employees", {"x": _count(LOW_SATISFACTION)}, _single),
    Measure("low_satisfaction_rate", {"n": _count(LOW_SATISFACTION), "d": _count()}, _ratio),
    Measure("elevated_employees", {"x": _count(ELEVATED)}, _single),
    Measure("elevated_rate", {"n": _count(ELEVATED), "d": _count()}, _ratio),
    Measure("average_salary_hike", _mean("percent_salary_hike", scale=100.0), _single),
    Measure("average_years_since_promotion", _mean("years_since_last_promotion"), _single),
    Measure("average_training_sessions", _mean("training_times_last_year"), _single),
    Measure("driver_headcount", {"x": Base("sum", "headcount")}, _single, table="drivers"),
    Measure("driver_attritions", {"x": Base("sum", "attritions")}, _single, table="drivers"),
    Measure("driver_attrition_rate", {"n": Base("sum", "attritions"), "d": Base("sum", "headcount")},
            _ratio, table="drivers"),
    Measure("driver_attrition_lift", _mean("attrition_lift"), _single, table="drivers"),
]}


def _resolve(measures: Sequence[str | Measure]) -> list[Measure]:
    out = []
    for m in measures:
        if isinstance(m, Measure):
            out.append(m)
        elif m in MEASURES:
            out.append(MEASURES[m])
        else:
            raise KeyError(f"unknown measure {m!r}; known: {sorted(MEASURES)}")
    return out


def slicer_condition(filters: Mapping[str, Sequence] | None, skip: frozenset = frozenset()) -> Column | None:
    """AND of ``column IN (values)`` over the slicers, leaving out ``skip`` columns.

    A NULL value never matches a selection.
    """
    cond = None
    for column, values in (filters or {}).items():
        if column in skip or values is None:
            continue
        c = F.col(column).isin(list(values))
        cond = c if cond is None else cond & c
    return cond


def evaluate(df: DataFrame, measures: Sequence[str | Measure], by: Sequence[str] = (),
             filters: Mapping[str, Sequence] | None = None, key: str = hr.KEY,
             drop_blank: bool = True) -> DataFrame:
    """Evaluate measures per group of ``by`` under slicer ``filters``.

    Returns the ``by`` columns followed by one column per measure.  Base
    aggregates shared by several measures are computed once.  All of them share
    one grouped pass, but for those that override a column of the grouping or
    the slicers: these have a pass without it, joined back on the remaining keys.
    """
    by = list(by)
    chosen = _resolve(measures)
    context = frozenset(by) | frozenset(filters or {})
    passes: dict[frozenset, dict[Base, str]] = {}
    names: dict[tuple[int, str], str] = {}
    for i, m in enumerate(chosen):
        for local, base in m.bases.items():
            slot = passes.setdefault(base.overrides & context, {})
            if base not in slot:
                slot[base] = f"_b{len(names)}_{local}"
            names[(i, local)] = slot[base]
    passes.setdefault(frozenset(), {})

    results = []
    for overrides, bases in passes.items():
        keys = [k for k in by if k not in overrides]
        cond = slicer_condition(filters, skip=overrides)
        src = df if cond is None else df.filter(cond)
        aggs = [base.agg(alias) for base, alias in bases.items()] or [A.rows("_rows")]
        res = A.summarize(src, keys, aggs, key=key)
        results.append((overrides, keys, res))

    main = next(r for o, _, r in results if not o)
    out = main
    for overrides, keys, res in results:
        if not overrides:
            continue
        renamed = res.select(*[F.col(k).alias(f"_j{j}") for j, k in enumerate(keys)],
                             *[c for c in res.columns if c not in keys])
        if keys:
            cond = None
            for j, k in enumerate(keys):
                c = out[k].eqNullSafe(renamed[f"_j{j}"])
                cond = c if cond is None else cond & c
            out = out.join(renamed, cond, "left").drop(*[f"_j{j}" for j in range(len(keys))])
        else:
            out = (out.withColumn("_one", F.lit(1))
                   .join(renamed.withColumn("_one", F.lit(1)), "_one", "left").drop("_one"))

    cols = {}
    for i, m in enumerate(chosen):
        cols[m.name] = m.combine({local: F.col(names[(i, local)]) for local in m.bases})
    result = out.select(*by, *[c.alias(n) for n, c in cols.items()])
    if by and drop_blank:
        result = A.drop_all_null(result, list(cols))
    return result


def measure_names(table: str | None = None) -> list[str]:
    return [n for n, m in MEASURES.items() if table is None or m.table == table]
