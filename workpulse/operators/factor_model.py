"""Aggregate association of the descriptive factors with attrition (log-odds weights).

The seven factors are 0/1 flags, so the whole data set reduces to at most
2^7 = 128 cells of (flag pattern, rows, leavers): the sufficient statistics
of a logistic regression on them.  Spark computes the cells with one grouped
aggregate (map-side partial counts, a tiny shuffle); the maximum-likelihood
fit then runs Newton-Raphson on the cells alone, which is exact and bounded
in size however many rows there are.  Nothing per employee is produced.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse import hr

RESULT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("odds_ratio", T.DoubleType()),
])


def factor_cells(gold: DataFrame, flags: Sequence[str] = hr.FACTOR_FLAGS) -> DataFrame:
    """Rows and leavers per pattern of factor flags, over rows with a Yes/No outcome."""
    known = gold.filter(F.col("attrition").isin(hr.YES, hr.NO))
    return known.groupBy(*flags).agg(F.count(F.lit(1)).alias("rows"),
                                      F.sum("attrition_flag").alias("leavers"))


class NotConverged(ArithmeticError):
    """The fit has a solution but did not reach it in the allowed number of steps."""


def separates(x: np.ndarray, rows: np.ndarray, leavers: np.ndarray, direction: np.ndarray) -> bool:
    """Does ``direction`` have all leavers on one side and all stayers on the other, ties on the border?"""
    side = x @ direction
    border = 1e-6 * np.max(np.abs(side))
    return bool(border > 0 and np.all(side[leavers > 0] >= -border) and np.all(side[leavers < rows] <= border))


def fit_logistic(x: np.ndarray, rows: np.ndarray, leavers: np.ndarray, max_steps: int = 25) -> np.ndarray | None:
    """Unpenalised maximum-likelihood fit of grouped data by Newton's method; None if there is none.

    ``x`` includes the intercept column.  There is no fit when the columns are
    dependent, or when some combination of them separates leavers from stayers:
    the coefficients then grow for ever, and the steps point in that direction.
    """
    if x.shape[0] == 0 or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    beta = np.zeros(x.shape[1])
    step = beta
    for _ in range(max_steps):
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        weights = rows * p * (1.0 - p)
        step = np.linalg.lstsq(x.T @ (x * weights[:, None]), x.T @ (leavers - rows * p), rcond=None)[0]
        beta = beta + step
        if np.max(np.abs(step)) < 1e-10 * (1.0 + np.max(np.abs(beta))):
            return beta
    if separates(x, rows, leavers, step):
        return None
    raise NotConverged(f"no solution within {max_steps} steps; the last one was {np.max(np.abs(step)):.3g}")


def attrition_factor_model(spark: SparkSession, gold: DataFrame,
                           flags: Sequence[str] = hr.FACTOR_FLAGS) -> DataFrame:
    """term, coefficient and odds_ratio for the intercept and each factor flag."""
    cells = factor_cells(gold, flags).collect()  # at most 2^len(flags) rows
    terms = ["intercept", *flags]
    if cells:
        x = np.array([[1.0] + [float(r[f]) for f in flags] for r in cells])
        n = np.array([float(r["rows"]) for r in cells])
        y = np.array([float(r["leavers"]) for r in cells])
        beta = fit_logistic(x, n, y)
    else:
        beta = None
    out = []
    for i, term in enumerate(terms):
        if beta is None:
            out.append((term, None, None))
        else:
            out.append((term, float(beta[i]), float(math.exp(beta[i]))))
    return spark.createDataFrame(out, RESULT_SCHEMA)
