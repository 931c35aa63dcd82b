"""Stored-object readers and line counts: fixture files, DuckDB cross-checks."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tessera.operators import lines as LC
from tessera.plans import objects as jobs
from tessera.sources import objects as obj_io

# made-up object contents for the test: content, LF count, reader lines
CASES = [
    (b"a\nb\n", 2, 2), (b"a\nb", 1, 2), (b"a\n\nb\n", 3, 3), (b"a\n\nb", 2, 3), (b"\n", 1, 1),
    (b"a\r\nb\r\n", 2, 2), (b"a\rb\r", 0, 2), (b"", 0, 0), (b"\xef\xbb\xbfh\r\n\r\n", 2, 2),
]


@pytest.fixture()
def object_dir(tmp_path):
    root = tmp_path / "bucket"
    names = []
    for i, (content, _, _) in enumerate(CASES):
        name = ["plain", "_hidden", ".dot", "sp ace", "ünï+code"][i % 5] + f"-{i}.csv"
        sub = root / "in" / f"d{i % 2}"
        sub.mkdir(parents=True, exist_ok=True)
        (sub / name).write_bytes(content)
        names.append(f"in/d{i % 2}/{name}")
    # bytes that are not UTF-8, made up for the test
    (root / "in" / "bad.bin").write_bytes(b"\xff\xfe\nx\r")
    names.append("in/bad.bin")
    return str(root), names


def test_read_objects_keeps_every_file(spark, object_dir):
    root, names = object_dir
    rows = {r.name: (r.length, bytes(r.content)) for r in obj_io.read_objects(spark, root).collect()}
    assert sorted(rows) == sorted(names)
    for (content, _, _), name in zip(CASES, names):
        assert rows[name] == (len(content), content)


def test_folders_are_listed_and_files_read_in_pieces_by_tasks(spark, object_dir, monkeypatch):
    root, names = object_dir
    os.mkdir(os.path.join(root, "empty"))
    files = obj_io.list_files(spark, root).collect()
    assert sorted(f.name for f in files) == sorted(names)
    assert all(f.length == os.path.getsize(os.path.join(root, f.name)) for f in files)
    monkeypatch.setattr(obj_io, "BATCH_BYTES", 8)
    columns = {"path": [f.path for f in files], "name": [f.name for f in files], "length": [f.length for f in files]}
    pieces = list(obj_io.read_bytes([pa.RecordBatch.from_pydict(columns)]))
    assert len(pieces) > 2 and [n for p in pieces for n in p.column("name").to_pylist()] == columns["name"]
    assert all(sum(map(len, p.column("content").to_pylist()[:-1])) < 8 for p in pieces)


def test_read_objects_accepts_paths(spark, object_dir):
    root, names = object_dir
    paths = [os.path.join(root, n) for n in names[:3]]
    got = sorted(r.name for r in obj_io.read_objects(spark, paths).collect())
    assert got == sorted(n.rsplit("/", 1)[-1] for n in names[:3])


def test_line_counts_by_rule(spark, object_dir):
    root, names = object_dir
    objs = obj_io.read_objects(spark, root)
    lf = {r.name: r.n_lines for r in LC.object_line_counts(objs).collect()}
    reader = {r.name: r.n_lines for r in LC.file_line_counts(objs).collect()}
    lines = {r.path: r["count"] for r in obj_io.read_text_files(spark, root).groupBy("path").count().collect()}
    for (content, n_lf, n_rec), name in zip(CASES, names):
        assert lf[name] == n_lf, name
        assert reader[name] == n_rec, name
        assert lines.get(name, 0) == n_rec, name
    assert lf["in/bad.bin"] is None and reader["in/bad.bin"] == 2 and lines["in/bad.bin"] == 2
    bad = [r.name for r in LC.invalid_utf8_objects(objs).collect()]
    assert bad == ["in/bad.bin"]


def test_read_text_values(spark, object_dir):
    root, names = object_dir
    rows = obj_io.read_text_files(spark, root)
    by_name = {}
    for r in rows.collect():
        by_name.setdefault(r.path, []).append(r.value)
    assert sorted(by_name[names[2]]) == ["", "a", "b"]
    assert by_name[names[8]] == ["﻿h", ""]


def test_line_count_job_writes_total(spark, object_dir, tmp_path):
    root, _ = object_dir
    out = str(tmp_path / "total")
    n = jobs.line_count_job(spark, root, out).first().n
    assert n == sum(c[2] for c in CASES) + 2
    assert open(next(p for p in (os.path.join(out, f) for f in os.listdir(out)) if p.endswith(".txt"))).read() == f"{n}\n"
    with pytest.raises(Exception):
        jobs.line_count_job(spark, root, out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_jobs_match_duckdb(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(jobs.count_object_lines(spark, d), d, jobs.COUNT_OBJECT_LINES_SQL)
    assert_same(jobs.count_file_lines(spark, d), d, jobs.COUNT_FILE_LINES_SQL)
    assert_same(jobs.line_count_methods_compare(spark, d), d, jobs.LINE_COUNT_COMPARE_SQL)
    assert_same(jobs.payload_text(spark, d), d, jobs.PAYLOAD_TEXT_SQL)


def test_payload_strict_mode(spark, mid_dir):
    with pytest.raises(Exception):
        jobs.payload_text(spark, mid_dir, strict=True).collect()
    ok = jobs.payload_text(spark, mid_dir).where(F.col("text").isNotNull())
    assert ok.where(~F.col("round_trip")).count() == 0


def test_large_files_use_splittable_reader(spark, object_dir):
    root, names = object_dir
    small = obj_io.read_text_files(spark, root).groupBy("path").count()
    large = obj_io.read_text_files(spark, root, whole_file_limit=0).groupBy("path").count()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_names_spark_keeps_are_read_once(spark, tmp_path):
    root = tmp_path / "kept"
    (root / "_p=1").mkdir(parents=True)
    (root / "_p=1" / "a.txt").write_bytes(b"x\n")
    (root / "_metadata").write_bytes(b"m\n")
    (root / "_hidden.txt").write_bytes(b"h\n")
    (root / "b.txt._COPYING_").write_bytes(b"c\n")
    names = sorted(r.name for r in obj_io.read_objects(spark, str(root)).collect())
    assert names == ["_hidden.txt", "_metadata", "_p=1/a.txt", "b.txt._COPYING_"]


def test_line_counts_agree_with_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # made-up object contents for the test, built from the bytes that matter
    contents = st.lists(st.binary(max_size=12).map(
        lambda b: bytes(b"a\n\r\xff"[x % 4] for x in b)), min_size=60, max_size=60)

    @settings(max_examples=4, deadline=None)
    @given(contents)
    def check(blobs):
        rows = [(f"o{i}", bytearray(b)) for i, b in enumerate(blobs)]
        df = spark.createDataFrame(rows, "name string, content binary")
        got = {r.name: (r.n_lf, r.n_records) for r in LC.compare_line_counts(df).collect()}
        for i, b in enumerate(blobs):
            assert got[f"o{i}"] == (b.count(b"\n"), len(b.splitlines())), b

    check()


def test_utf8_text_agrees_with_strict_python_decoding(spark):
    import random

    from tessera.functions.text import utf8_text

    # made-up byte strings for the test: valid letters, a byte-order mark, a
    # surrogate, overlong and out-of-range forms, stray and cut-off bytes
    pool = [b"a", b"\xc3\xa9", b"\xed\xa0\x80", b"\xf0\x9f\x98\x80", b"\xc0\xaf", b"\xe0\x80\xaf",
            b"\xf4\x90\x80\x80", b"\xff", b"\x80", b"\xe2\x82", b"\xef\xbb\xbf", b"\x00"]
    rng = random.Random(1)
    blobs = [b"".join(rng.choice(pool) for _ in range(rng.randint(0, 4))) for _ in range(600)]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, c binary")
    got = {r.i: r.t for r in df.select("i", utf8_text(F.col("c")).alias("t")).collect()}
    for i, b in enumerate(blobs):
        try:
            want = b.decode("utf-8")
        except UnicodeDecodeError:
            want = None
        assert got[i] == want, b


def test_byte_order_marks_stay_at_every_size(spark, tmp_path):
    # made-up texts: with a mark, without one, and with one that is not at the start
    texts = {"a b%20.txt": "\ufeffh\nsecond\n\ufeffthird\n", "plain.txt": "h\nx\ufeff\n", "sub/long.txt": "\ufeff" + "line\n" * 30_000}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    expected = sorted((name, line) for name, text in texts.items() for line in text.split("\n")[:-1])
    for limit in (obj_io.WHOLE_FILE_LIMIT, 0):
        got = obj_io.read_text_files(spark, str(tmp_path), whole_file_limit=limit)
        assert sorted((r.path, r.value) for r in got.collect()) == expected
    roots = [str(tmp_path / name) for name in ("one", "two")]  # files of the same name, one with a mark
    for root, text in zip(roots, ("\ufeffh\n", "h\n")):
        os.mkdir(root)
        with open(f"{root}/same.txt", "w", encoding="utf-8") as file:
            file.write(text)
    assert sorted(r.value for r in obj_io.read_text_files(spark, roots, whole_file_limit=0).collect()) == ["h", "\ufeffh"]


def test_addresses_match_duckdb(spark, odd_dir, mid_dir):
    for tables in (odd_dir, mid_dir):
        assert_same(jobs.load_addresses(spark, tables), tables, jobs.LOAD_ADDRESSES_SQL)


def test_address_lines_of_all_kinds(spark, tmp_path):
    # made-up address files for the test
    files = {"a": b'\xef\xbb\xbfname,street,number,town,postcode\r\nA,"B, ""C""",7,,\r\r" D ",E,"08",F,"1"\n1,2,3,4\n1,2,x,4,5\n'
                  b'a"b,2,3,4,5\n,,1234567890,,\n"' + b'""' * 20_000 + b'",,1,,', "b": b"\xff,a,1,b,c", "c": b""}
    spark.createDataFrame([(n, bytearray(c)) for n, c in files.items()], "name string, content binary") \
        .write.parquet(str(tmp_path / "text_objects.parquet"))
    out = str(tmp_path / "out")
    got = jobs.load_addresses(spark, str(tmp_path), out).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [("a", 2, "A", 'B, "C"', 7, "", ""), ("a", 4, " D ", "E", 8, "F", "1"), ("a", 9, '"' * 20_000, "", 1, "", "")]
    rejected = spark.read.parquet(out).where("kind = 'rejected'").orderBy("line_no")
    assert [(r.line_no, r.line) for r in rejected.collect()] == [
        (5, "1,2,3,4"), (6, "1,2,x,4,5"), (7, 'a"b,2,3,4,5'), (8, ",,1234567890,,")]
    assert [r.object_name for r in spark.read.parquet(out).where("kind = 'not_utf8'").collect()] == ["b"]
