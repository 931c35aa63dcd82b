"""Judge web captures by the block lists that held when they were fetched.

Lists change: a domain is blocked, cleared, and blocked again.  Each dated entry
holds until the next entry for its domain, so entries become intervals, and a
capture is judged by the interval that its fetch time falls into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to so many listed domains are sent to all tasks, which then drop all others at once.
BROADCAST_DOMAINS = 500_000


def host_of(url: Column) -> Column:
    """The host of an absolute URL in lower case, without user, port and final
    dot; null when there is none."""
    authority = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), r"\.?(:\d*)?$", ""))
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """A host and the domains above it, the longest first."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def list_intervals(entries: DataFrame) -> DataFrame:
    """(domain, verdict, since, until): each entry until the next one for its domain.

    Of entries for one domain and time, the last in alphabetical order of the
    verdict holds.  Entries without a domain or date are void."""
    dated = entries.where("domain is not null and since is not null") \
        .groupBy(F.lower("domain").alias("domain"), "since").agg(F.max("verdict").alias("verdict"))
    return dated.withColumn("until", F.lead("since").over(Window.partitionBy("domain").orderBy("since")))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at",
                   id_col: str = "page_id") -> DataFrame:
    """(id, url, fetch time, domain, verdict) per capture.

    ``entries`` has columns domain, verdict and since; a null verdict clears the
    domain.  The longest listed domain of the host with a verdict at fetch time
    decides; ``domain`` and ``verdict`` are null when there is none, when the URL
    has no host or the fetch time is missing.  Repeated captures give one row
    each.

    Captures and intervals meet by domain and month, so that a host with a large
    share of all captures is spread over the months it was fetched in.  Domains above
    the hosts that no list names, such as ``com``, fall away before that.  Without
    captures there are no rows, without entries no verdicts."""
    narrow = captures.select(F.col(id_col).alias("id"), F.col(url).alias("url"), F.col(fetched).alias("fetched"))
    asked = narrow.select("url", "fetched").distinct() \
        .select("*", _month(F.col("fetched")).alias("month"), F.explode(domains_of(host_of(F.col("url")))).alias("domain"))
    span = narrow.agg(_month(F.min("fetched")).alias("first"), _month(F.max("fetched")).alias("last"))
    first = F.greatest("first", _month(F.col("since")))
    last = F.least("last", F.coalesce(_month(F.col("until")), F.col("last")))
    held = list_intervals(entries).where("verdict is not null").join(F.broadcast(span)).where(first <= last) \
        .select("domain", "verdict", "since", "until", F.explode(F.sequence(first, last)).alias("month"))
    listed = held.select("domain").distinct()
    if listed.limit(BROADCAST_DOMAINS + 1).count() <= BROADCAST_DOMAINS:
        asked = asked.join(F.broadcast(listed), "domain", "left_semi")
    active = asked.join(held, ["domain", "month"]) \
        .where((F.col("since") <= F.col("fetched")) & (F.col("until").isNull() | (F.col("fetched") < F.col("until")))) \
        .groupBy("url", "fetched").agg(F.max_by(F.struct("domain", "verdict"), F.length("domain")).alias("entry"))
    return narrow.join(active, ["url", "fetched"], "left") \
        .select(F.col("id").alias(id_col), F.col("url").alias(url), F.col("fetched").alias(fetched),
                F.col("entry.domain").alias("domain"), F.col("entry.verdict").alias("verdict"))
