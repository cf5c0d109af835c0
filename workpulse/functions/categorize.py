"""Generic row-level categorisation: comparisons, 0/1 flags, ordered bands and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compare(column: Column | str, op: str, value: Any) -> Column:
    """``column <op> value`` as a Column; NULL when the column is NULL."""
    try:
        fn = _OPS[op]
    except KeyError:
        raise ValueError(f"unknown comparison {op!r}; expected one of {sorted(_OPS)}") from None
    return fn(_col(column), F.lit(value))


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL (INT)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def band(column: Column | str, rules: Sequence[tuple[str | None, Any, str]],
         null_label: str | None = None) -> Column:
    """Ordered band label: the first matching ``(op, bound, label)`` rule wins.

    A rule with ``op`` None is the default and must come last.  Values that no
    rule matches, and NULL, take the default label unless ``null_label`` is
    given, in which case NULL takes that label instead.
    """
    col = _col(column)
    default = None
    expr = None
    for op, bound, text in rules:
        if op is None:
            default = text
            continue
        cond = compare(col, op, bound)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    out = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    if null_label is not None:
        out = F.when(col.isNull(), F.lit(null_label)).otherwise(out)
    return out


def label(column: Column | str, mapping: Mapping[Any, str]) -> Column:
    """Readable label for a code; any other code and NULL give NULL."""
    col = _col(column)
    expr = None
    for code, text in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr if expr is not None else F.lit(None).cast("string")
