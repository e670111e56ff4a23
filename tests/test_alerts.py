"""Alerts over two streams: one runs ahead, the other's rows arrive late and after a stop."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from entrisk.sources.tables import table_path
from entrisk.streaming import alerts
from tests.compare import assert_frames_equal

# Made-up records for the test.
NEWS = [("a", "消极", "2020-03-31"), ("a", "消极", "2020-03-31"), ("a", "积极", "2020-04-01"), ("a", "消极", "2020-04-01"),
        ("b", "消极", "2020/03/31"), ("b", "消极", "2020-02-30"), ("b", "消极", None), ("c", "消极", "2020-01-01")]
CHANGES = [("a", 20200101093000), ("a", 20200331), ("a", 20200402000000), ("b", 20200330), ("c", 20209999), ("c", 20191231000000), (None, 20200101)]


def test_late_rows_after_a_restart_correct_the_alerts(spark, scratch_dir):
    news, changes = f"{scratch_dir}/news", f"{scratch_dir}/changes"
    os.makedirs(news), os.makedirs(changes)

    def arrive(folder, name, columns, rows):
        pq.write_table(pa.table(dict(zip(columns, map(list, zip(*rows))))), f"{folder}/{name}.parquet")

    def current():
        alerts.stream_risk_alerts(spark, {"source": news}, {"source": changes}, f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
        return {(r.id, str(r.day), r.bad_news, r.changes, str(r.last_change)) for r in spark.read.parquet(f"{scratch_dir}/out/current").collect()}

    article, change = ("id", "positive_negtive", "public_date"), ("id", "bgrq")
    arrive(news, "1", article, NEWS[:3])
    arrive(news, "2", article, NEWS[3:])
    arrive(changes, "1", change, CHANGES[2:3])
    assert current() == set()
    arrive(changes, "2", change, CHANGES[:2])
    arrive(changes, "3", change, CHANGES[3:])
    assert current() == {("a", "2020-03-31", 2, 2, "2020-03-31"), ("a", "2020-04-01", 1, 1, "2020-03-31"), ("c", "2020-01-01", 1, 1, "2019-12-31")}


def test_alerts_of_whole_tables_match_sql(spark, root):
    con = duckdb.connect()
    for name in ("news_info", "change_info"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    want = con.execute(alerts.RISK_ALERTS_SQL).df()
    assert len(want) > 0
    assert_frames_equal(alerts.risk_alerts_stream(spark, root).toPandas(), want, ["id", "day"])
