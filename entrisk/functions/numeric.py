"""Row-wise arithmetic across columns with explicit NULL rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sum_skip_null(cols: Sequence[Column | str]) -> Column:
    """Sum with NULL taken as 0, so an all-NULL row sums to 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in _cols(cols)])


def sum_strict(cols: Sequence[Column | str]) -> Column:
    """Sum that is NULL as soon as one operand is NULL."""
    return reduce(lambda a, b: a + b, _cols(cols))


def null_count(cols: Sequence[Column | str]) -> Column:
    """How many of the columns are NULL in the row."""
    return reduce(lambda a, b: a + b, [c.isNull().cast("int") for c in _cols(cols)])


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL for a NULL operand or a zero divisor."""
    a, b = _cols([a, b])
    return F.try_divide(a.cast("double"), b.cast("double"))


def log1p_or_null(c: Column | str) -> Column:
    """ln(1 + x); NULL for NULL and for x <= -1."""
    c = _cols([c])[0]
    return F.when(c > -1, F.log1p(c))


def exact_bucket(c: Column | str, cases: Sequence[tuple[object, int]], default: int) -> Column:
    """Code by exact value: the first matching case, else ``default`` (NULL too)."""
    c = _cols([c])[0]
    expr = None
    for value, code in cases:
        expr = F.when(c == value, code) if expr is None else expr.when(c == value, code)
    return F.coalesce(expr.otherwise(default), F.lit(default))
