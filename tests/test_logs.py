"""Log parsing, buckets and histograms: edge cases and DuckDB cross-checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

# made-up log lines for the test: (line, expected bucket, well formed)
CASES = [
    ("2024-01-01 00:00:00 1", "0-6", True),
    ("2024-01-01 05:59:59 1", "0-6", True),
    ("2024-01-01 06:00:00 1", "6-12", True),
    ("2024-01-01 12:00:00 1", "12-18", True),
    ("2024-01-01 18:00:00 1", "18-24", True),
    ("2024-01-01 23:59:59 1", "18-24", True),
    ("2024-01-01 24:00:00 1", None, True),
    ("2024-01-01 -1:00:00 1", None, True),
    ("x 7:aa:bb y", "6-12", True),
    ("2024-01-01 ７:00:00 1", "6-12", True),
    ("2024-01-01 007:00:00 1\r", "6-12", True),
    ("2024-01-01 " + "9" * 40 + ":00:00 1", None, True),
    ("2024-01-01 -" + "0" * 30 + "5:00:00 1", None, True),
    ("2024-01-01 0000000000000000000000012:00:00 1", "12-18", True),
    (" 7:00:00 ", "6-12", True),
    ("2024-01-01 06:00 1", None, False),
    ("2024-01-01 xx:00:00 1", None, False),
    ("2024-01-01 1.5:00:00 1", None, False),
    ("", None, False),
    ("   ", None, False),
    ("2024-01-01  06:00:00 1", None, False),
    ("2024-01-01 06:00:00 1 ", None, False),
    ("2024-01-01\t06:00:00 1", None, False),
]


def _lines(spark, values):
    return spark.createDataFrame([("f.log", i + 1, v) for i, v in enumerate(values)],
                                 "path string, line_no bigint, value string")


def test_command_line_runs_jobs(spark, small_dir, tmp_path, capsys):
    from tessera.__main__ import main

    assert main(["run", "logs.count_lines", small_dir, str(tmp_path / "n")]) == 0
    assert spark.read.parquet(str(tmp_path / "n")).first().n == spark.read.parquet(
        f"{small_dir}/log_lines.parquet").count()
    assert main(["histogram", small_dir, str(tmp_path / "h"), "--tolerant"]) == 0
    printed = capsys.readouterr().out.strip().splitlines()
    assert len(printed) == spark.read.text(str(tmp_path / "h" / "counts")).count()


def test_literal_split_agrees_with_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tessera.functions.text import split_literal

    # made-up text and separators, rich in characters that regular expressions treat specially
    alphabet = st.sampled_from(list("a.|*+?()[]{}^$\\ -:"))
    pairs = st.lists(st.tuples(st.text(alphabet, max_size=10), st.text(alphabet, min_size=1, max_size=2)),
                     min_size=40, max_size=40)

    @settings(max_examples=4, deadline=None)
    @given(pairs)
    def check(items):
        for sep in {s for _, s in items}:
            values = [v for v, s in items if s == sep]
            df = spark.createDataFrame([(v,) for v in values], "value string")
            got = [r[0] for r in df.select(split_literal(F.col("value"), sep)).collect()]
            assert got == [v.split(sep) for v in values], sep

    check()
