"""Segment totals against SQL, and their sums against the grand total."""

from __future__ import annotations

import pytest

from entrisk.plans import segments
from tests.compare import assert_frames_equal


def test_segments_match_sql_and_add_up(spark, root, duck):
    got = segments.risk_by_segment(spark, root).toPandas()
    assert_frames_equal(got, duck.execute(segments.RISK_BY_SEGMENT_SQL).df(), list(segments.SEGMENTS))
    fixed = got[list(segments.SEGMENTS)].notna()
    total = got[~fixed.any(axis=1)].iloc[0]
    levels = got.groupby([fixed[c] for c in segments.SEGMENTS])
    assert len(levels) == 8
    for column in ("companies", "labelled", "unlawful", "to_score", "expected"):
        assert levels[column].sum().tolist() == pytest.approx([total[column]] * 8)
