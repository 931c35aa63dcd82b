"""Activity of hosts and ids over the server-log table ``log_lines``."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import activity as A
from tessera.plans.logs import PARSED_LOG_SQL
from tessera.session import table

#: The period that the logs cover: from the first moment to before the second.
PERIOD = (datetime(2024, 1, 1), datetime(2024, 7, 1))


def host_longest_silence(spark: SparkSession, tables_dir: str, period: tuple[datetime, datetime] = PERIOD) -> DataFrame:
    """Per host that wrote logs, its longest stretch without a record, to find outages
    and missing files.  The host is the second part of a log's path."""
    lines = table(spark, tables_dir, "log_lines")
    parts = F.split("path", "/")
    records = lines.where(F.size(parts) > 2).select(parts[1].alias("host"), A.second_of(F.col("value")).alias("second"))
    return A.longest_silences(records, "host", "second", *period)


def daily_active_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the records, the distinct ids on them and the ids never seen before."""
    return A.ids_per_day(A.id_days(table(spark, tables_dir, "log_lines")))


def weekly_id_retention(spark: SparkSession, tables_dir: str, start: date = PERIOD[0].date(),
                        end: date = PERIOD[1].date() - timedelta(days=1)) -> DataFrame:
    """Of the ids first seen in each week, how many are seen again in each later week."""
    return A.weekly_retention(A.id_days(table(spark, tables_dir, "log_lines")), start, end)


def id_visits(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Per id, its visits: stretches of records without a pause of ``pause_minutes``, to
    see how often and how long ids are active instead of how many lines they cause."""
    value = F.col("value")
    an_id = F.regexp_replace(F.substring(value, 21, 1 << 30), r"\r\z", "")
    records = table(spark, tables_dir, "log_lines").select(an_id.alias("id"), A.second_of(value).alias("second"))
    return A.visits(records, "id", "second", pause_minutes * 60)


# DuckDB statements stating the same results over ``log_lines``.
HOST_LONGEST_SILENCE_SQL = r"""
WITH r AS (
  SELECT string_split(path, '/')[2] AS host, TRY_CAST(value[:19] AS TIMESTAMP) AS moment FROM log_lines
  WHERE len(string_split(path, '/')) > 2
    AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [^ ]*', 's')),
k AS (SELECT * FROM r WHERE moment >= TIMESTAMP '2024-01-01' AND moment < TIMESTAMP '2024-07-01'),
e AS (SELECT host, moment FROM k UNION ALL
      SELECT DISTINCT host, unnest([TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01']) FROM k),
g AS (SELECT host, lag(moment) OVER (PARTITION BY host ORDER BY moment) AS since, moment FROM e),
b AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY moment - since DESC, since) AS place FROM g WHERE since IS NOT NULL)
SELECT host, (SELECT count(*) FROM k WHERE k.host = b.host) AS n_records, since AS silent_from, moment AS silent_to,
       epoch(moment - since)::BIGINT AS silent_seconds
FROM b WHERE place = 1"""

ID_VISITS_SQL = r"""
WITH r AS (
  SELECT regexp_replace(value[21:], '\r$', '') AS id, TRY_CAST(value[:19] AS TIMESTAMP) AS moment FROM log_lines
  WHERE regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [^ ]*', 's')),
g AS (SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY id ORDER BY moment) >= INTERVAL 30 MINUTE, true) AS opens
      FROM r WHERE moment IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY id ORDER BY moment) AS visit FROM g)
SELECT id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS n_records FROM v GROUP BY id, visit"""

_ID_DAYS_SQL = PARSED_LOG_SQL + r"""
, i AS (SELECT regexp_replace(id, '\r$', '') AS id, TRY_CAST(date AS DATE) AS day FROM parsed
        WHERE ok AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL)
"""

DAILY_ACTIVE_IDS_SQL = _ID_DAYS_SQL + """
, seen AS (SELECT id, min(day) AS day FROM i GROUP BY id)
SELECT day, count(*) AS n_records, count(DISTINCT id) AS n_ids, (SELECT count(*) FROM seen WHERE seen.day = i.day) AS n_new_ids
FROM i GROUP BY day"""

WEEKLY_ID_RETENTION_SQL = _ID_DAYS_SQL + """
, weeks AS (SELECT DISTINCT id, date_trunc('week', day)::DATE AS week FROM i WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
seen AS (SELECT *, min(week) OVER (PARTITION BY id) AS first_week FROM weeks),
counts AS (SELECT first_week, ((week - first_week) // 7)::INTEGER AS weeks_later, count(*) AS n_ids FROM seen GROUP BY ALL)
SELECT *, n_ids / first_value(n_ids) OVER (PARTITION BY first_week ORDER BY weeks_later) AS share FROM counts"""
