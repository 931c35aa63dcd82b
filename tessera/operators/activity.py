"""When log records were written, and by whom: silences of a host, ids per day and
how many of them come back.

A busy host or id is cut by time before anything needs an order, so no task ever
sorts all its records."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.logs import parse_log

DAY = 86_400
_MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [^ ]*\z"


def second_of(value: Column) -> Column:
    """Seconds since 1970 (UTC) of a line ``YYYY-MM-DD HH:MM:SS ID``; null for other lines
    and for dates or times that don't exist."""
    day = F.unix_date(F.substring(value, 1, 10).try_cast("date"))
    hours, minutes, seconds = (F.substring(value, place, 2).try_cast("int") for place in (12, 15, 18))
    return F.when(value.rlike(_MOMENT), day * F.lit(DAY).cast("long") + hours * 3600 + minutes * 60 + seconds)


def longest_silences(records: DataFrame, key: str, second: str, start: datetime, end: datetime) -> DataFrame:
    """The longest stretch without a record from ``start`` to ``end`` (UTC), per ``key``:
    ``n_records, silent_from, silent_to, silent_seconds``; the earliest one on ties.

    Each day of a key is summed up as its first and last record and the longest gap
    between two; days are then joined end to end."""
    opening, closing = (int(moment.replace(tzinfo=timezone.utc).timestamp()) for moment in (start, end))

    def gap(since: Column, until: Column) -> Column:
        return F.when(since.isNotNull(), F.struct((until - since).alias("seconds"), (-since).alias("minus_since")))

    seconds = records.where((F.col(second) >= opening) & (F.col(second) < closing)) \
        .groupBy(key, F.col(second).alias("_at")).agg(F.count(F.lit(1)).alias("_n")).withColumn("_day", F.floor(F.col("_at") / DAY))
    before = F.lag("_at").over(Window.partitionBy(key, "_day").orderBy("_at"))
    days = seconds.withColumn("_gap", gap(before, F.col("_at"))).groupBy(key, "_day").agg(
        F.sum("_n").alias("_n"), F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.max("_gap").alias("_gap"))
    day_before = F.lag("_last", 1, opening).over(Window.partitionBy(key).orderBy("_day"))
    longest = days.withColumn("_gap", F.greatest("_gap", gap(day_before.cast("long"), F.col("_first")))).groupBy(key).agg(
        F.sum("_n").alias("n_records"), F.greatest(F.max("_gap"), gap(F.max("_last"), F.lit(closing).cast("long"))).alias("_gap"))
    since, length = -F.col("_gap")["minus_since"], F.col("_gap")["seconds"]
    return longest.select(key, "n_records", F.timestamp_seconds(since).alias("silent_from"),
                          F.timestamp_seconds(since + length).alias("silent_to"), length.alias("silent_seconds"))


def visits(records: DataFrame, key: str, second: str, pause: int = 1800) -> DataFrame:
    """Records of each ``key`` grouped into visits: ``key, started_at, ended_at, n_records``.

    A record ``pause`` seconds or more after the one before it starts a new visit.  Visits
    are found within each day first, then those that go on over midnight are joined, so
    the second step sees a few rows per day, however busy the key."""
    def joined(pieces: DataFrame, keys: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("_from")
        opens = F.coalesce(F.col("_from") - F.lag("_to").over(in_order) >= pause, F.lit(True))
        return pieces.withColumn("_opens", opens.cast("long")).withColumn("_visit", F.sum("_opens").over(in_order)) \
            .groupBy(*keys, "_visit").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("_n").alias("_n"))

    seconds = records.where(F.col(second).isNotNull()).groupBy(key, F.col(second).alias("_from")).agg(F.count(F.lit(1)).alias("_n"))
    in_days = joined(seconds.withColumn("_to", F.col("_from")).withColumn("_day", F.floor(F.col("_from") / DAY)), [key, "_day"])
    return joined(in_days.drop("_visit"), [key]).select(
        key, F.timestamp_seconds("_from").alias("started_at"), F.timestamp_seconds("_to").alias("ended_at"), F.col("_n").alias("n_records"))


def id_days(lines: DataFrame) -> DataFrame:
    """``id, day, n``: well-formed lines per id and real calendar day.

    A trailing CR belongs to the line end and not to the id."""
    parsed = parse_log(lines.select("value"), on_error="drop")
    day = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date").try_cast("date"))
    return parsed.select(F.regexp_replace("id", r"\r\z", "").alias("id"), day.alias("day")).dropna() \
        .groupBy("id", "day").agg(F.count(F.lit(1)).alias("n"))


def _with_first(periods: DataFrame, period: str) -> DataFrame:
    """Add ``first``, the earliest ``period`` of the id; an id has one row per period."""
    return periods.withColumn("first", F.min(period).over(Window.partitionBy("id")))


def ids_per_day(days: DataFrame) -> DataFrame:
    """From :func:`id_days`: records, distinct ids and ids never seen before, per day."""
    return _with_first(days, "day").groupBy("day").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("day") == F.col("first")).alias("n_new_ids"))


def weekly_retention(days: DataFrame, start: date, end: date) -> DataFrame:
    """From :func:`id_days`: of the ids first seen in a week (Monday to Sunday), how many
    are seen each number of weeks later.  Only days from ``start`` to ``end`` count."""
    weeks = days.where(F.col("day").between(start, end)).select("id", F.trunc("day", "week").alias("week")).distinct()
    later = (F.datediff("week", "first") / 7).cast("int")
    counts = _with_first(weeks, "week").groupBy(F.col("first").alias("first_week"), later.alias("weeks_later")) \
        .agg(F.count(F.lit(1)).alias("n_ids"))
    everyone = F.max("n_ids").over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("n_ids") / everyone)
