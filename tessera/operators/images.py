"""Image tables and their per-image transforms.

The tensor table holds one image per row: ``id, label, channels, height,
width, pixels`` where ``pixels`` is a flat ``ARRAY<DOUBLE>`` in channel-first
order, value (c, y, x) at index ``(c*height + y)*width + x``.

Flips are
Spark higher-order functions over that array, so they run in the JVM.  Turning
bytes into numbers, reordering, per-channel scaling, crops, blurs and colour-space changes are too slow or not
expressible that way; they run as NumPy code over Arrow batches (``mapInArrow``), one batch of rows at a
time, on the executors.

Random augmentations draw their numbers from a hash of (seed, epoch, image id)
and a salt naming the draw, so the result does not depend on partitioning or
row order, and a new epoch gives new draws.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.operators.sampling import hash_fraction
from tessera.session import ship_package

# Per-channel mean and spread of the ImageNet photos, used to undo a
# normalisation for viewing (R, G, B).
VIEW_MEAN = (0.485, 0.456, 0.406)
VIEW_STD = (0.229, 0.224, 0.225)

# Per-channel mean and spread of the CIFAR-10 training photos (R, G, B).
CHANNEL_MEAN = (0.4914, 0.4822, 0.4465)
CHANNEL_STD = (0.2023, 0.1994, 0.2010)


#: Images that are changed at once, to bound a task's memory.
JITTER_ROWS = 256


def _list_of_doubles(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, pa.float64()))


def _change_each(batches: Iterator[pa.RecordBatch], change: Callable[..., np.ndarray], given: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Replace ``pixels`` by what ``change`` makes of each image (channels, rows, columns)
    and the values of its ``given`` columns."""
    for batch in (whole.slice(start, JITTER_ROWS) for whole in batches for start in range(0, whole.num_rows, JITTER_ROWS)):
        shapes = zip(*[batch.column(c).to_pylist() for c in ("channels", "height", "width")])
        values = zip(*[batch.column(c).to_pylist() for c in given]) if given else repeat(())
        changed, offsets = [np.zeros(0)], [0]
        for pixels, shape, value in zip(batch.column("pixels"), shapes, values):
            image = pixels.values.to_numpy(zero_copy_only=False).reshape(shape)
            changed.append(change(image, *value).reshape(-1) if image.size else image.reshape(-1))
            offsets.append(offsets[-1] + changed[-1].size)
        yield batch.set_column(batch.schema.get_field_index("pixels"), "pixels", _list_of_doubles(np.concatenate(changed), np.asarray(offsets)))


# ---------------------------------------------------------------- bytes to tensors

def _grey_bytes_to_doubles(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blobs = batch.column(column)
        if isinstance(blobs, pa.ChunkedArray):
            blobs = blobs.combine_chunks()
        bufs = blobs.buffers()
        offsets = np.frombuffer(bufs[1], np.int32)[blobs.offset: blobs.offset + len(blobs) + 1]
        data = bufs[2]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        values = raw[offsets[0]:offsets[-1]].astype(np.float64)
        pixels = _list_of_doubles(values, offsets - offsets[0])
        keep = [n for n in batch.schema.names if n != column]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in keep] + [pixels], names=keep + ["pixels"])


def grey_bytes_to_tensor(images: DataFrame, pixels_col: str = "pixels") -> DataFrame:
    """Replace a column of 8-bit grey bytes with ``pixels ARRAY<DOUBLE>``
    holding the byte values 0..255 in the same order."""
    ship_package(images.sparkSession)
    out_schema = images.drop(pixels_col).schema.add("pixels", ArrayType(DoubleType()))
    return images.mapInArrow(lambda it: _grey_bytes_to_doubles(it, pixels_col), out_schema)


def _decoded_to_rgb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        d = batch.to_pydict()
        chunks, offsets = [], [0]
        for h, w, c, data in zip(d["height"], d["width"], d["channels"], d["data"]):
            arr = np.frombuffer(data, np.uint8)[: h * w * c].reshape(h, w, c)
            if c == 1:
                rgb = np.repeat(arr, 3, axis=2)
            else:
                rgb = arr[:, :, [2, 1, 0]]  # decoder order is blue, green, red (and alpha)
            chunks.append(rgb.transpose(2, 0, 1).reshape(-1).astype(np.float64) / 255.0)
            offsets.append(offsets[-1] + chunks[-1].size)
        values = np.concatenate(chunks) if chunks else np.zeros(0)
        cols = [pa.array(d["id"], pa.int64()), pa.array(d["path"], pa.string()), pa.array(d["label"], pa.int32()),
                pa.array([3] * len(d["id"]), pa.int32()), pa.array(d["height"], pa.int32()),
                pa.array(d["width"], pa.int32()), _list_of_doubles(values, np.asarray(offsets))]
        yield pa.RecordBatch.from_arrays(cols, names=["id", "path", "label", "channels", "height", "width", "pixels"])


def to_tensor(decoded: DataFrame) -> DataFrame:
    """Decoded images (``path, label, height, width, channels, data`` as the
    image source gives them) to channel-first RGB values in [0, 1].

    Grey images repeat their value in all three channels and an alpha channel
    is dropped.  ``id`` is a 64-bit hash of the path, the same on every run."""
    ship_package(decoded.sparkSession)
    src = decoded.select(F.xxhash64("path").alias("id"), "path", "label", "height", "width", "channels", "data")
    return src.mapInArrow(_decoded_to_rgb, "id bigint, path string, label int, channels int, height int, "
                                           "width int, pixels array<double>")


# ---------------------------------------------------------------- index remaps

def _plane() -> Column:
    return F.col("height") * F.col("width")


def flatten_image(images: DataFrame) -> DataFrame:
    """Grey images as one flat vector, row after row (``vector``).  Tensor
    pixels are already stored row-major, so this is a checked rename."""
    return images.select("id", "label", F.when(F.size("pixels") == _plane() * F.col("channels"), F.col("pixels"))
                         .otherwise(F.raise_error(F.lit("pixel count does not match the image shape")))
                         .alias("vector"))


def _columns_to_unit_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(start, JITTER_ROWS) for whole in batches for start in range(0, whole.num_rows, JITTER_ROWS)):
        pixels, heights, widths = batch.column("pixels"), *[batch.column(c).to_numpy().astype(np.int64) for c in ("height", "width")]
        if not np.array_equal(pixels.value_lengths().to_numpy(), heights * widths):
            raise ValueError("pixel count does not match the image shape")
        values = pixels.flatten().to_numpy(zero_copy_only=False)
        scaled, offsets = np.zeros(len(values)), np.concatenate(([0], np.cumsum(heights * widths)))
        # neighbours of one shape are scaled together
        starts = np.flatnonzero((np.diff(heights, prepend=-1) != 0) | (np.diff(widths, prepend=-1) != 0))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            part, shape = slice(offsets[start], offsets[end]), (end - start, heights[start], widths[start])
            images = values[part].reshape(shape)
            lengths = np.sqrt((images * images).sum(axis=1, keepdims=True))
            np.divide(images, lengths, out=scaled[part].reshape(shape), where=lengths > 0)
        yield batch.set_column(batch.schema.get_field_index("pixels"), "pixels", _list_of_doubles(scaled, offsets))


def l2_normalize_columns(images: DataFrame) -> DataFrame:
    """Divide every pixel column (fixed x, all rows y) of one-channel images by
    its Euclidean length; all-zero columns stay zero."""
    ship_package(images.sparkSession)
    return images.mapInArrow(_columns_to_unit_length, images.schema)


def grey_bytes_to_unit_columns(images: DataFrame) -> DataFrame:
    """:func:`grey_bytes_to_tensor` and then :func:`l2_normalize_columns`, in the same
    tasks, so that the tensors are handed to Python once."""
    ship_package(images.sparkSession)
    out_schema = images.drop("pixels").schema.add("pixels", ArrayType(DoubleType()))
    return images.mapInArrow(lambda it: _columns_to_unit_length(_grey_bytes_to_doubles(it, "pixels")), out_schema)


def to_channel_last(images: DataFrame, undo: bool = False, mean: Sequence[float] = VIEW_MEAN,
                    std: Sequence[float] = VIEW_STD) -> DataFrame:
    """``pixels_hwc``: value (y, x, c) at index ``(y*width + x)*channels + c``.

    With ``undo`` the values first become ``std[c]*v + mean[c]``, clipped to
    [0, 1]."""
    ship_package(images.sparkSession)
    staged = images.select("id", "height", "width", "channels", "pixels")

    def reorder(image: np.ndarray) -> np.ndarray:
        if undo:
            means, stds = (np.reshape(values[:len(image)], (-1, 1, 1)) for values in (mean, std))
            image = np.clip(stds * image + means, 0.0, 1.0)
        return image.transpose(1, 2, 0)

    return staged.mapInArrow(lambda batches: _change_each(batches, reorder, []), staged.schema).withColumnRenamed("pixels", "pixels_hwc")


def normalize_channels(images: DataFrame, mean: Sequence[float] = CHANNEL_MEAN,
                       std: Sequence[float] = CHANNEL_STD) -> DataFrame:
    """Every value of channel c becomes ``(v - mean[c]) / std[c]``."""
    ship_package(images.sparkSession)

    def standardise(image: np.ndarray) -> np.ndarray:
        means, stds = (np.reshape(values[:len(image)], (-1, 1, 1)) for values in (mean, std))
        return (image - means) / stds

    return images.mapInArrow(lambda batches: _change_each(batches, standardise, []), images.schema)


def _draw(seed: int, epoch: int, salt: str) -> Column:
    return hash_fraction(F.lit(str(seed)), F.lit(str(epoch)), F.col("id"), F.lit(salt))


def random_flip(images: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Mirror left to right when a fair coin of (seed, epoch, id) says so:
    ``flipped`` and the new ``pixels``."""
    w = F.col("width")
    flipped = images.withColumn("flipped", _draw(seed, epoch, "flip") < 0.5)
    mirrored = F.transform(F.col("pixels"), lambda v, i: F.get(F.col("pixels"), i + w - 1 - 2 * (i % w)))
    return flipped.withColumn("pixels", F.when(F.col("flipped"), mirrored).otherwise(F.col("pixels")))


def flip(images: DataFrame) -> DataFrame:
    """Mirror every image left to right."""
    w = F.col("width")
    return images.withColumn("pixels", F.transform(F.col("pixels"),
                                                   lambda v, i: F.get(F.col("pixels"), i + w - 1 - 2 * (i % w))))


def crop_at(images: DataFrame, top: Column, left: Column, padding: int) -> DataFrame:
    """Window of the original size from the image padded with ``padding`` zeros
    on every side, starting at (``top``, ``left``) of the padded image."""
    ship_package(images.sparkSession)
    staged = images.withColumn("top", top.cast("int")).withColumn("left", left.cast("int"))

    def cut(image: np.ndarray, top: int, left: int) -> np.ndarray:
        (_, h, w), y, x = image.shape, top - padding, left - padding
        out = np.zeros_like(image)
        inside = image[:, max(y, 0):max(y + h, 0), max(x, 0):max(x + w, 0)]
        if inside.size:
            y, x = max(-y, 0), max(-x, 0)
            out[:, y:y + inside.shape[1], x:x + inside.shape[2]] = inside
        return out

    return staged.mapInArrow(lambda batches: _change_each(batches, cut, ["top", "left"]), staged.schema)


def random_crop(images: DataFrame, seed: int, epoch: int, padding: int = 4) -> DataFrame:
    """Zero-pad by ``padding`` and cut a window of the original size whose top
    and left are drawn uniformly from ``0 .. 2*padding``."""
    span = 2 * padding + 1
    top = F.floor(_draw(seed, epoch, "top") * span)
    left = F.floor(_draw(seed, epoch, "left") * span)
    return crop_at(images, top, left, padding)


def _blur(image: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Weighted sums of neighbours along rows, then along columns; edges are mirrored
    about the edge pixels without repeating them."""
    radius = len(weights) // 2
    for axis in (2, 1):
        padded = np.pad(image, [(radius, radius) if a == axis else (0, 0) for a in range(3)], "reflect")
        size = image.shape[axis]
        image = sum(weight * (padded[:, :, k:k + size] if axis == 2 else padded[:, k:k + size]) for k, weight in enumerate(weights))
    return image


def blur_with(images: DataFrame, sigma: Column, radius: int = 2) -> DataFrame:
    """Separable Gaussian blur with the per-row ``sigma``: weights
    ``exp(-k^2 / (2 sigma^2))`` for ``k = -radius..radius`` normalised to sum 1,
    applied along rows, then along columns, with mirrored edges."""
    ship_package(images.sparkSession)
    raw = F.transform(F.sequence(F.lit(-radius), F.lit(radius)), lambda k: F.exp(-(k * k) / (2 * F.col("sigma") * F.col("sigma"))))
    total = F.aggregate(raw, F.lit(0.0), lambda a, weight: a + weight)
    staged = images.withColumn("sigma", sigma.cast("double")).withColumn("_weights", F.transform(raw, lambda weight: weight / total))
    return staged.mapInArrow(lambda batches: _change_each(batches, _blur, ["_weights"]), staged.schema).drop("_weights")


def gaussian_blur(images: DataFrame, seed: int, epoch: int, sigma_min: float = 0.1,
                  sigma_max: float = 2.0) -> DataFrame:
    """5x5 Gaussian blur with sigma drawn uniformly from [sigma_min, sigma_max]."""
    sigma = F.lit(sigma_min) + _draw(seed, epoch, "sigma") * (sigma_max - sigma_min)
    return blur_with(images, sigma)


# ---------------------------------------------------------------- colour changes (Arrow)

def _grey(img: np.ndarray) -> np.ndarray:
    return 0.299 * img[0] + 0.587 * img[1] + 0.114 * img[2]


def _rgb_to_hsv(img: np.ndarray) -> np.ndarray:
    r, g, b = img
    maxc, minc = img.max(axis=0), img.min(axis=0)
    v = maxc
    delta = maxc - minc
    s = np.where(maxc > 0, delta / np.where(maxc > 0, maxc, 1), 0.0)
    safe = np.where(delta > 0, delta, 1)
    rc, gc, bc = (maxc - r) / safe, (maxc - g) / safe, (maxc - b) / safe
    hue = np.where(maxc == r, bc - gc, np.where(maxc == g, 2.0 + rc - bc, 4.0 + gc - rc))
    hue = np.where(delta > 0, (hue / 6.0) % 1.0, 0.0)
    return np.stack([hue, s, v])


def _hsv_to_rgb(hsv: np.ndarray) -> np.ndarray:
    h, s, v = hsv
    i = np.floor(h * 6.0)
    f = h * 6.0 - i
    p, q, t = v * (1 - s), v * (1 - s * f), v * (1 - s * (1 - f))
    i = i.astype(int) % 6
    r = np.choose(i, [v, q, p, p, t, v])
    g = np.choose(i, [t, v, v, q, p, p])
    b = np.choose(i, [p, p, t, v, v, q])
    return np.stack([r, g, b])


def jitter_one(img: np.ndarray, brightness: float, contrast: float, saturation: float, hue: float,
               order: Sequence[int]) -> np.ndarray:
    """Apply the four colour changes to one ``3 x H x W`` image in [0, 1], in
    ``order`` (0 brightness, 1 contrast, 2 saturation, 3 hue)."""
    out = img
    for op in order:
        if op == 0:
            out = np.clip(out * brightness, 0, 1)
        elif op == 1:
            out = np.clip(contrast * out + (1 - contrast) * _grey(out).mean(), 0, 1)
        elif op == 2:
            out = np.clip(saturation * out + (1 - saturation) * _grey(out)[None], 0, 1)
        else:
            hsv = _rgb_to_hsv(out)
            hsv[0] = (hsv[0] + hue) % 1.0
            out = _hsv_to_rgb(hsv)
    return out


def _jitter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(start, JITTER_ROWS) for whole in batches for start in range(0, whole.num_rows, JITTER_ROWS)):
        d, pixels = batch.drop_columns("pixels").to_pydict(), batch.column("pixels")
        chunks, offsets = [], [0]
        for i in range(len(d["id"])):
            img = pixels[i].values.to_numpy(zero_copy_only=False).reshape(3, d["height"][i], d["width"][i])
            out = jitter_one(img, d["brightness"][i], d["contrast"][i], d["saturation"][i], d["hue"][i],
                             d["order"][i])
            chunks.append(out.reshape(-1))
            offsets.append(offsets[-1] + out.size)
        values = np.concatenate(chunks) if chunks else np.zeros(0)
        cols = [batch.column(n) for n in ("id", "brightness", "contrast", "saturation", "hue", "order")]
        yield pa.RecordBatch.from_arrays(cols + [_list_of_doubles(values, np.asarray(offsets))],
                                         names=["id", "brightness", "contrast", "saturation", "hue", "order",
                                                "pixels"])


def color_jitter(images: DataFrame, seed: int, epoch: int, strength: float = 0.3,
                 hue_shift: float = 0.3) -> DataFrame:
    """Random brightness, contrast and saturation factors in
    ``[1 - strength, 1 + strength]`` and a hue shift in ``[-hue_shift, hue_shift]``
    (a fraction of the colour circle), applied in a random order.

    The draws and the order are Spark columns from the (seed, epoch, id) hash;
    the pixel work runs in NumPy over Arrow batches."""
    ship_package(images.sparkSession)

    def factor(salt):
        return F.lit(1.0 - strength) + _draw(seed, epoch, salt) * (2 * strength)

    keys = [_draw(seed, epoch, f"order{k}") for k in range(4)]
    ranked = F.array_sort(F.array(*[F.struct(keys[k].alias("u"), F.lit(k).alias("op")) for k in range(4)]))
    drawn = images.select("id", "height", "width", "pixels",
                          factor("brightness").alias("brightness"), factor("contrast").alias("contrast"),
                          factor("saturation").alias("saturation"),
                          (F.lit(-hue_shift) + _draw(seed, epoch, "hue") * (2 * hue_shift)).alias("hue"),
                          F.transform(ranked, lambda s: s["op"]).alias("order"))
    return drawn.mapInArrow(_jitter_batches, "id bigint, brightness double, contrast double, saturation double, "
                                             "hue double, order array<int>, pixels array<double>")
