"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, datetime.date):  # one library gives dates, the other midnights
        return pd.Timestamp(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def _records(pdf: pd.DataFrame, key: Sequence[str]) -> dict:
    out = {}
    for rec in pdf.to_dict("records"):
        k = tuple(_norm(rec[c]) for c in key)
        out.setdefault(k, []).append(rec)
    return out


def assert_frames_equal(
    spark_pdf: pd.DataFrame,
    duck_pdf: pd.DataFrame,
    key: Sequence[str] | None,
    rel: float = 1e-9,
    abs_: float = 1e-9,
) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (
        list(spark_pdf.columns), list(duck_pdf.columns)
    )
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    cols = list(spark_pdf.columns)
    if key is None:
        key = cols
    left, right = _records(spark_pdf, key), _records(duck_pdf, key)
    assert left.keys() == right.keys(), "key sets differ"
    bad = []
    for k, rows in left.items():
        others = right[k]
        assert len(rows) == len(others), (k, len(rows), len(others))
        if len(rows) == 1:
            pairs = [(rows[0], others[0])]
        else:
            srt = lambda rs: sorted(rs, key=lambda r: tuple(str(_norm(r[c])) for c in cols))
            pairs = list(zip(srt(rows), srt(others)))
        for a, b in pairs:
            for c in cols:
                if not _close(a[c], b[c], rel, abs_):
                    bad.append((k, c, a[c], b[c]))
    assert not bad, f"{len(bad)} cells differ, e.g. {bad[:5]}"
