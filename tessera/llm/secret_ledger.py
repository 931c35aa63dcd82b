"""Secret scanning that looks at every text once per rule.

Texts are addressed by their content.  A ledger in the shared folder records
which rule versions have seen which text and what they found, so a new run scans
only texts, or rules, that are new, however many paths and versions hold them.
Findings are joined back to all paths."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import text_pieces
from tessera.session import path_exists, ship_package


class Rule(NamedTuple):
    """A kind of secret: leftmost matches of ``pattern`` that do not overlap, of
    which those count whose ``group`` has at least ``length`` characters.
    ``screen`` is a fast pattern that every text with a match also matches."""

    kind: str
    pattern: str
    group: int
    length: int
    screen: str

    @property
    def version(self) -> str:
        """Changes with the rule, so that a changed rule scans all texts again."""
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


#: Assigned passwords and keys, cloud access keys, and long hexadecimal strings.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
         "(?i:password|passwd|secret|token|api_?key)"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Rule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)
_SPANS = pa.list_(pa.struct([("rule", pa.string()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_LEDGER = "blob binary, rules array<string>, spans array<struct<rule: string, kind: string, start: int, end: int>>"


def find_spans(text: str, rule: Rule) -> list[dict]:
    """Where ``text`` holds secrets of one kind, in code points, end exclusive."""
    found = re.compile(rule.pattern, re.ASCII).finditer(text)
    return [{"rule": rule.version, "kind": rule.kind, "start": m.start(), "end": m.end()} for m in found
            if m.end(rule.group) - m.start(rule.group) >= rule.length]


def _found_by(names: Column) -> Column:
    """A ledger row's spans that the named rule versions found.

    Older ledgers name no rule in a span; there its kind tells which of the row's
    rules found it."""
    wanted = F.array_intersect("rules", names)
    return F.filter("spans", lambda s: F.exists(wanted, lambda rule: F.coalesce(
        s["rule"] == rule, F.regexp_replace(rule, "-[0-9a-f]{12}$", "") == s["kind"])))


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows for ``texts`` (blob, text, rules): what the named rules find."""
    ship_package(texts.sparkSession)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            spans: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            for rule in rules:
                wanted = [rule.version in names for names in piece.column("rules").to_pylist()]
                screened = pc.match_substring_regex(piece.column("text"), rule.screen).to_pylist()
                for i, text in enumerate(piece.column("text")):
                    if wanted[i] and screened[i]:
                        spans[i] += find_spans(text.as_py(), rule)
            yield pa.RecordBatch.from_arrays([piece.column("blob"), piece.column("rules"), pa.array(spans, _SPANS)],
                                             ["blob", "rules", "spans"])

    return texts.select("blob", "text", "rules").mapInArrow(scan, _LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add ``blob``, the SHA-256 of the text, and ``spans``, all secrets in it.

    ``versions`` has a row for each version of each path.  ``ledger`` is a folder
    that this function creates or appends to.  A null text counts as an empty
    one; repeated rows each get their findings; an empty table gives no rows.
    Columns named ``blob`` or ``spans`` are refused."""
    clash = {"blob", "spans"} & set(versions.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten")
    spark = versions.sparkSession
    names = F.array(*[F.lit(rule.version) for rule in rules])
    content = F.coalesce(text, F.lit(""))
    blob = F.unhex(F.sha2(content.cast("binary"), 256))
    texts = versions.select(blob.alias("blob"), content.alias("text"))
    if path_exists(spark, ledger):
        seen = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob") \
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        unseen = texts.select("blob").distinct().join(seen, "blob", "left") \
            .withColumn("rules", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))) \
            .where(F.size("rules") > 0).select("blob", "rules")
        new = texts.join(unseen, "blob").dropDuplicates(["blob"])
    else:
        new = texts.dropDuplicates(["blob"]).withColumn("rules", names)
    _scan(new, rules).write.mode("append").parquet(ledger)
    kinds = [rule.kind for rule in rules]
    order = F.array(*[F.lit(kind) for kind in kinds])
    found = spark.read.schema(_LEDGER).parquet(ledger).where(F.size("spans") > 0) \
        .where(F.arrays_overlap("rules", names)).groupBy("blob").agg(F.flatten(F.collect_list(_found_by(names))).alias("spans"))
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    known = found.select("blob", F.transform(F.array_distinct(by_place), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
    return versions.withColumn("blob", blob).join(known, "blob", "left").select(
        *[F.col(c) for c in versions.columns], "blob", F.coalesce("spans", F.array().cast(known.schema["spans"].dataType)).alias("spans"))
