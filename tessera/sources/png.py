"""Pixels of small plain PNG files.

Spark's ``image`` source needs milliseconds for each file, however small it is, which
is most of the work in a folder of many small pictures.  Those are decoded here; all
other files are left to that source.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Larger files and pictures are not worth it: decoding them takes longer than starting to.
MOST_BYTES = 1 << 16
#: Chunks that don't change what the pixels mean.
PLAIN_CHUNKS = {b"IHDR", b"IDAT", b"IEND", b"tEXt", b"pHYs", b"tIME"}
#: Channels by colour type: grey, RGB and RGB with alpha.
CHANNELS = {0: 1, 2: 3, 6: 4}


def _paeth(left: int, up: int, corner: int) -> int:
    guess = left + up - corner
    return min((left, up, corner), key=lambda near: abs(guess - near))


def _restore(kind: int, row: np.ndarray, above: np.ndarray, step: int) -> np.ndarray:
    """A row's bytes from the differences that are stored; ``step`` bytes make a pixel."""
    if kind == 0:
        return row
    if kind == 1:
        return np.cumsum(row.reshape(-1, step), axis=0, dtype=np.uint8).reshape(-1)
    if kind == 2:
        return row + above
    values, up = [0] * step + row.tolist(), [0] * step + above.tolist()
    for i in range(step, len(values)):
        left = values[i - step]
        values[i] = (values[i] + ((left + up[i]) // 2 if kind == 3 else _paeth(left, up[i], up[i - step]))) & 255
    return np.array(values[step:], np.uint8)


def decode(data: bytes) -> tuple[int, int, int, bytes] | None:
    """Height, width, channels and the pixels row by row, blue before green and red, as
    Spark's ``image`` source gives them.

    None for everything but small files with 8 bits a channel, without palette, interlacing
    or colour corrections, and for files with an error."""
    if not data.startswith(SIGNATURE) or len(data) > MOST_BYTES:
        return None
    chunks, at = [], len(SIGNATURE)
    while at + 12 <= len(data) and (not chunks or chunks[-1][0] != b"IEND"):
        size, kind = struct.unpack_from(">I4s", data, at)
        body = data[at + 8:at + 8 + size]
        if kind not in PLAIN_CHUNKS or data[at + 8 + size:at + 12 + size] != struct.pack(">I", zlib.crc32(kind + body)):
            return None
        chunks.append((kind, body))
        at += 12 + size
    if not chunks or chunks[0][0] != b"IHDR" or len(chunks[0][1]) != 13 or chunks[-1][0] != b"IEND":
        return None
    width, height, depth, colour, *methods = struct.unpack(">IIBBBBB", chunks[0][1])
    step = CHANNELS.get(colour)
    if depth != 8 or step is None or any(methods) or not 0 < height * (width * step + 1) <= MOST_BYTES or not width:
        return None
    inflate = zlib.decompressobj()
    try:
        stored = inflate.decompress(b"".join(body for kind, body in chunks if kind == b"IDAT"), MOST_BYTES + 1)
    except zlib.error:
        return None
    if not inflate.eof or len(stored) != height * (width * step + 1):
        return None
    rows = np.frombuffer(stored, np.uint8).reshape(height, width * step + 1)
    if rows[:, 0].max() > 4:
        return None
    pixels = rows[:, 1:]
    if rows[:, 0].any():
        pixels, above = pixels.copy(), np.zeros(width * step, np.uint8)
        for y, kind in enumerate(rows[:, 0].tolist()):
            pixels[y] = above = _restore(kind, pixels[y], above, step)
    pixels = pixels.reshape(height, width, step)
    return height, width, step, (pixels if step == 1 else pixels[:, :, [2, 1, 0, 3][:step]]).tobytes()
