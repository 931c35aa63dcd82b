"""Image tables: tensor layout, transforms against NumPy, augmentation laws."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tessera.operators import images as IM
from tessera.plans import images as jobs
from tessera.sources import images as image_io
from tessera.sources import png


def _tensors(spark, images):
    rows = [(i, 0, int(a.shape[0]), int(a.shape[1]), int(a.shape[2]), a.reshape(-1).astype(float).tolist())
            for i, a in enumerate(images)]
    return spark.createDataFrame(rows, "id bigint, label int, channels int, height int, width int, "
                                       "pixels array<double>")


def _np_blur(img, sigma):
    k = np.arange(-2, 3)
    w = np.exp(-(k ** 2) / (2 * sigma ** 2))
    w /= w.sum()
    padded = np.pad(img, ((0, 0), (0, 0), (2, 2)), mode="reflect")
    rows = sum(w[j] * padded[:, :, j: j + img.shape[2]] for j in range(5))
    padded = np.pad(rows, ((0, 0), (2, 2), (0, 0)), mode="reflect")
    return sum(w[j] * padded[:, j: j + img.shape[1], :] for j in range(5))


@pytest.fixture(scope="module")
def images():
    rng = np.random.default_rng(3)
    return [rng.random((3, 5, 6)), rng.random((3, 4, 4)), np.full((3, 3, 3), 0.25)]


def test_blur_matches_numpy_and_keeps_constants(spark, images):
    df = _tensors(spark, images)
    out = {r.id: (r.sigma, np.array(r.pixels)) for r in IM.gaussian_blur(df, seed=1, epoch=0).collect()}
    for i, img in enumerate(images):
        sigma, px = out[i]
        assert 0.1 <= sigma <= 2.0
        np.testing.assert_allclose(px.reshape(img.shape), _np_blur(img, sigma), atol=1e-12)
    np.testing.assert_allclose(out[2][1], 0.25, atol=1e-12)


def test_flip_twice_is_identity_and_coin_is_fair(spark, images):
    df = _tensors(spark, images)
    twice = IM.flip(IM.flip(df)).collect()
    for r, img in zip(sorted(twice, key=lambda r: r.id), images):
        np.testing.assert_array_equal(np.array(r.pixels), img.reshape(-1))
    once = {r.id: np.array(r.pixels) for r in IM.flip(df).collect()}
    np.testing.assert_array_equal(once[0].reshape(images[0].shape), images[0][:, :, ::-1])
    many = spark.range(4000).select(F.col("id"), F.lit(1).alias("height"), F.lit(2).alias("width"),
                                    F.array(F.lit(0.0), F.lit(1.0)).alias("pixels"))
    share = IM.random_flip(many, seed=9, epoch=0).agg(F.avg(F.col("flipped").cast("double"))).first()[0]
    assert 0.45 <= share <= 0.55
    other = IM.random_flip(many, seed=9, epoch=1).agg(F.avg(F.col("flipped").cast("double"))).first()[0]
    assert other != share


def test_crop_at_centre_is_identity_and_offsets_match_numpy(spark, images):
    df = _tensors(spark, images)
    same = IM.crop_at(df, F.lit(4), F.lit(4), 4).collect()
    for r in same:
        np.testing.assert_array_equal(np.array(r.pixels), images[r.id].reshape(-1))
    got = {r.id: (r.top, r.left, np.array(r.pixels)) for r in IM.random_crop(df, seed=2, epoch=3).collect()}
    for i, img in enumerate(images):
        top, left, px = got[i]
        assert 0 <= top <= 8 and 0 <= left <= 8
        padded = np.pad(img, ((0, 0), (4, 4), (4, 4)))
        want = padded[:, top: top + img.shape[1], left: left + img.shape[2]]
        np.testing.assert_array_equal(px.reshape(img.shape), want)


def test_channel_last_and_normalize(spark, images):
    df = _tensors(spark, images)
    for r in IM.to_channel_last(df).collect():
        np.testing.assert_array_equal(np.array(r.pixels_hwc), images[r.id].transpose(1, 2, 0).reshape(-1))
    mean, std = np.array(IM.VIEW_MEAN), np.array(IM.VIEW_STD)
    for r in IM.to_channel_last(df, undo=True).collect():
        want = np.clip(images[r.id] * std[:, None, None] + mean[:, None, None], 0, 1).transpose(1, 2, 0)
        np.testing.assert_allclose(np.array(r.pixels_hwc), want.reshape(-1), atol=1e-12)
    cm, cs = np.array(IM.CHANNEL_MEAN), np.array(IM.CHANNEL_STD)
    for r in IM.normalize_channels(df).collect():
        want = (images[r.id] - cm[:, None, None]) / cs[:, None, None]
        np.testing.assert_allclose(np.array(r.pixels), want.reshape(-1), atol=1e-12)


def test_l2_normalize_example(spark):
    df = spark.createDataFrame([(1, 0, 1, 2, 3, [3.0, 0.0, 1.0, 4.0, 0.0, 0.0])],
                               "id bigint, label int, channels int, height int, width int, pixels array<double>")
    got = IM.l2_normalize_columns(df).first().pixels
    np.testing.assert_allclose(got, [0.6, 0.0, 1.0, 0.8, 0.0, 0.0], atol=1e-15)


def test_color_jitter_keeps_range_and_identity_factors(spark, images):
    df = _tensors(spark, images)
    rows = IM.color_jitter(df, seed=4, epoch=0).collect()
    for r in rows:
        assert sorted(r.order) == [0, 1, 2, 3]
        assert 0.7 <= r.brightness <= 1.3 and -0.3 <= r.hue <= 0.3
        px = np.array(r.pixels)
        assert px.min() >= 0 and px.max() <= 1
    img = images[0]
    same = IM.jitter_one(img, 1.0, 1.0, 1.0, 0.0, [3, 2, 1, 0])
    np.testing.assert_allclose(same, img, atol=1e-12)


def test_columns_of_unit_length_keep_other_columns(spark):
    a = np.arange(12.0).reshape(4, 3) * [0, 1, 2]
    got = IM.l2_normalize_columns(_tensors(spark, [a[None], a[None, :, :2]]).withColumn("split", F.lit("train"))).orderBy("id")
    assert "MapInArrow" in got._jdf.queryExecution().toString()  # a few microseconds for each image instead of milliseconds
    for row, image in zip(got.collect(), (a, a[:, :2])):
        want = image / np.maximum(np.sqrt((image ** 2).sum(axis=0)), 1e-300)
        assert row.split == "train" and np.allclose(row.pixels, want.reshape(-1), atol=1e-15)


def test_color_jitter_hands_over_few_images_at_once():
    n = 2 * IM.JITTER_ROWS + 1
    columns = {"id": range(n), "height": [1] * n, "width": [2] * n, "pixels": [[i / n] * 6 for i in range(n)], "hue": [0.0] * n,
               "order": [[0, 1, 2, 3]] * n, **{name: [1.0] * n for name in ("brightness", "contrast", "saturation")}}
    parts = list(IM._jitter_batches([pa.RecordBatch.from_pydict({k: list(v) for k, v in columns.items()})]))
    assert [p.num_rows for p in parts] == [IM.JITTER_ROWS, IM.JITTER_ROWS, 1]
    assert np.allclose([p for part in parts for p in part.column("pixels").to_pylist()], columns["pixels"])


def test_grey_bytes_to_tensor(spark):
    df = spark.createDataFrame([(1, bytearray([0, 255, 7])), (2, bytearray())], "id bigint, pixels binary")
    got = {r.id: r.pixels for r in IM.grey_bytes_to_tensor(df).collect()}
    assert got == {1: [0.0, 255.0, 7.0], 2: []}


def test_digit_jobs_match_duckdb(spark, odd_dir):
    assert_same(jobs.flatten_image(spark, odd_dir), odd_dir, jobs.FLATTEN_IMAGE_SQL)
    assert_same(jobs.l2_normalize(spark, odd_dir), odd_dir, jobs.L2_NORMALIZE_SQL)


def test_image_folder_labels_and_bad_files(spark, tmp_path):
    import struct
    import zlib

    def png(h, w, channels):
        # a minimal valid PNG, made up for the test
        color = {1: 0, 3: 2, 4: 6}[channels]
        raw = b"".join(b"\x00" + bytes(range(w * channels)) for _ in range(h))

        def chunk(kind, data):
            return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
        return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0))
                + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))

    base = tmp_path / "photos"
    files = {"dataset/train/b/x.png": png(2, 3, 3), "dataset/train/a/IMG 1.PNG": png(2, 2, 1),
             "dataset/train/a/n.txt": b"not an image", "dataset/train/c/t.png": png(2, 2, 3)[:30],
             "dataset/test/b/y.png": png(2, 2, 4), "dataset/test/a/empty.png": b"",
             "dataset/test/b/deeper/z.png": png(2, 2, 3), "dataset/test/loose.png": png(2, 2, 3)}
    for rel, data in files.items():
        (base / rel).parent.mkdir(parents=True, exist_ok=True)
        (base / rel).write_bytes(data)
    got = {r.path: r for r in jobs.read_image_folder(spark, str(base)).collect()}
    assert set(got) == {"dataset/train/b/x.png", "dataset/train/a/IMG 1.PNG", "dataset/test/b/y.png",
                        "dataset/test/b/deeper/z.png"}
    assert (got["dataset/train/b/x.png"].label, got["dataset/train/b/x.png"].channels) == (1, 3)
    assert (got["dataset/train/a/IMG 1.PNG"].label, got["dataset/train/a/IMG 1.PNG"].channels) == (0, 1)
    assert (got["dataset/test/b/y.png"].label, got["dataset/test/b/y.png"].channels) == (1, 4)
    assert got["dataset/test/b/deeper/z.png"].class_name == "b"
    balance = {(r.split, r.class_name): (r.label, r.n_images, r.n_bad)
               for r in jobs.photo_class_balance(spark, str(base)).collect()}
    assert balance == {("train", "a"): (0, 1, 1), ("train", "b"): (1, 1, 0), ("train", "c"): (2, 0, 1),
                       ("test", "a"): (0, 0, 1), ("test", "b"): (1, 2, 0)}
    tensors = {r.path: r for r in jobs.to_tensor(spark, str(base)).collect()}
    x = tensors["dataset/train/b/x.png"]
    assert (x.channels, x.height, x.width, len(x.pixels)) == (3, 2, 3, 18)
    row = np.arange(9).reshape(3, 3)  # one image row of R, G, B samples
    np.testing.assert_allclose(np.array(x.pixels).reshape(3, 2, 3)[:, 0, :], row.T / 255.0)
    grey = tensors["dataset/train/a/IMG 1.PNG"]
    g = np.array(grey.pixels).reshape(3, 2, 2)
    np.testing.assert_array_equal(g[0], g[1])
    np.testing.assert_array_equal(g[0], g[2])


def _png(colour, channels, rows, height, width):
    """A PNG file made up for the test, from rows that start with their filter's number."""
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    assert all(len(row) == width * channels + 1 for row in rows)
    return (png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(b"".join(rows))) + chunk(b"IEND", b""))


def test_small_pngs_decode_as_by_the_image_source(spark, tmp_path):
    rng = np.random.default_rng(3)
    folder = tmp_path / "dataset" / "train" / "a [b]"
    folder.mkdir(parents=True)
    for colour, channels in png.CHANNELS.items():
        rows = [bytes([kind]) + rng.bytes(7 * channels) for kind in (4, 3, 2, 1, 0, 1, 2, 3, 4)]
        (folder / f"{colour}.png").write_bytes(_png(colour, channels, rows, 9, 7))
        assert png.decode((folder / f"{colour}.png").read_bytes()) is not None
    (folder / "{not}.png").write_bytes(b"no picture")
    big = [b"\0" + rng.bytes(200 * 3) for _ in range(150)]  # too large to be decoded without the image source
    (folder / "big*.png").write_bytes(_png(2, 3, big, 150, 200))
    assert png.decode((folder / "big*.png").read_bytes()) is None
    root = str(tmp_path / "dataset" / "train")
    found = image_io.read_image_folder(spark, str(tmp_path), ["dataset/train"]).images
    expected = {r["name"]: tuple(r)[1:] for r in image_io._by_image_source(spark, root, root).collect()}
    assert len(expected) == 4
    assert {r["path"].removeprefix("dataset/train/"): (r.height, r.width, r.channels, r.mode, r.data) for r in found.collect()} == expected


def test_small_pngs_are_opened_once(spark, tmp_path):
    picture = tmp_path / "dataset" / "train" / "oak" / "a.png"
    picture.parent.mkdir(parents=True)
    picture.write_bytes(_png(2, 3, [bytes(10)] * 2, 2, 3))
    folder = image_io.read_image_folder(spark, str(tmp_path), ["dataset/train"])
    picture.write_bytes(b"made up for the test: no picture any more")
    assert [(r.height, r.width, len(r.data)) for r in folder.images.collect()] == [(2, 3, 18)]


def test_files_named_to_the_image_source_share_listing_tasks(spark, tmp_path):
    for k in range(150):
        (tmp_path / f"{k}.png").write_bytes(b"no picture")
    tasks, before = spark.sparkContext.statusTracker(), spark.conf.get(image_io.LISTING_TASKS)
    spark.sparkContext.setJobGroup("named-images", "look up named images")
    try:
        found = image_io._by_image_source(spark, str(tmp_path), [str(tmp_path / f"{k}.png") for k in range(150)])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tasks.getJobIdsForGroup("named-images") for s in tasks.getJobInfo(job).stageIds]
    assert stages and max(tasks.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(image_io.LISTING_TASKS) == before
    assert found.count() == 0


def test_channel_last_is_not_computed_value_by_value(spark, images):
    tensors = _tensors(spark, [*images, np.zeros((3, 0, 4))])
    for undo in (False, True):
        out = IM.to_channel_last(tensors, undo=undo)
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert "MapInArrow" in plan and "transform(" not in plan
        found = {r["id"]: r["pixels_hwc"] for r in out.collect()}
        for i, image in enumerate(images):
            expected = np.clip(image * np.reshape(IM.VIEW_STD, (3, 1, 1)) + np.reshape(IM.VIEW_MEAN, (3, 1, 1)), 0, 1) if undo else image
            assert found[i] == expected.transpose(1, 2, 0).reshape(-1).tolist()
        assert found[len(images)] == []


def test_channels_are_not_standardised_value_by_value(spark, images):
    out = IM.normalize_channels(_tensors(spark, images))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "transform(" not in plan
    for r in out.collect():
        expected = (images[r["id"]] - np.reshape(IM.CHANNEL_MEAN, (3, 1, 1))) / np.reshape(IM.CHANNEL_STD, (3, 1, 1))
        assert r["pixels"] == expected.reshape(-1).tolist()
