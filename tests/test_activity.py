"""Silences and activity of ids: agreement with DuckDB, and made-up logs."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tessera.operators import activity as A
from tessera.plans import activity as jobs


@pytest.mark.parametrize("job, sql", [
    (jobs.host_longest_silence, jobs.HOST_LONGEST_SILENCE_SQL), (jobs.daily_active_ids, jobs.DAILY_ACTIVE_IDS_SQL),
    (jobs.weekly_id_retention, jobs.WEEKLY_ID_RETENTION_SQL), (jobs.id_visits, jobs.ID_VISITS_SQL)])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_activity_matches_duckdb(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def test_silences_at_the_edges_and_on_ties(spark):
    start, end = datetime(2024, 1, 1), datetime(2024, 1, 5)
    lines = [("edge", "2024-01-04 00:00:00 a"), ("tie", "2024-01-02 00:00:00 a"), ("tie", "2024-01-03 00:00:00 "),
             ("tie", "2024-01-04 00:00:00 a"), ("tie", "2024-01-04 00:00:00 a"), ("inner", "2024-01-01 00:00:00 a"),
             ("inner", "2024-01-01 12:00:00 a"), ("inner", "2024-01-04 23:59:59 a\r"), ("none", "2024-01-05 00:00:00 a"),
             ("none", "2024-02-30 00:00:00 a"), ("none", "2024-01-02 24:00:00 a"), ("none", "2024-01-02 00:00:00"), ("none", None)]
    records = spark.createDataFrame(lines, "host string, value string").select("host", A.second_of(F.col("value")).alias("at"))
    got = {r.host: tuple(r)[1:] for r in A.longest_silences(records, "host", "at", start, end).collect()}
    day = 86_400
    assert got == {"edge": (1, start, datetime(2024, 1, 4), 3 * day), "tie": (4, start, datetime(2024, 1, 2), day),
                   "inner": (3, datetime(2024, 1, 1, 12), datetime(2024, 1, 4, 23, 59, 59), 3 * day + day // 2 - 1)}


def test_visits_over_midnight_and_at_the_limit(spark):
    moments = [("a", "2024-01-01 23:50:00"), ("a", "2024-01-02 00:19:59"), ("a", "2024-01-02 00:19:59"), ("a", "2024-01-02 00:49:59"),
               ("a", "2024-01-02 23:59:59"), ("a", "2024-01-03 00:00:00"), ("a", "2024-01-09 00:00:00"), ("", "2024-01-01 00:00:00")]
    records = spark.createDataFrame([(key, f"{moment} x") for key, moment in moments] + [("a", None)], "id string, value string")
    got = A.visits(records.select("id", A.second_of(F.col("value")).alias("at")), "id", "at").orderBy("id", "started_at").collect()
    assert [(r.id, str(r.started_at), str(r.ended_at), r.n_records) for r in got] == [
        ("", "2024-01-01 00:00:00", "2024-01-01 00:00:00", 1), ("a", "2024-01-01 23:50:00", "2024-01-02 00:19:59", 3),
        ("a", "2024-01-02 00:49:59", "2024-01-02 00:49:59", 1), ("a", "2024-01-02 23:59:59", "2024-01-03 00:00:00", 2),
        ("a", "2024-01-09 00:00:00", "2024-01-09 00:00:00", 1)]
