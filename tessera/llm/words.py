"""White-space-separated words of Arrow text batches, as codes into the batch's
own vocabulary, so that per-word work is done once per distinct word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task handles at once (one longer text is handled alone).
PIECE_BYTES = 4 << 20
#: Bytes as they count: A-Z as a-z; ASCII letters, digits and all of UTF-8 beyond ASCII make words.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


class Words(NamedTuple):
    """Words of several texts: those of text i are codes[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def text_pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
                piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of a piece total about ``piece_bytes``.

    Memory that a batch needed goes back to the system after it, because Python
    workers live on between tasks."""
    for batch in batches:
        size = batch.column(column).nbytes
        step = max(1, int(batch.num_rows * piece_bytes / max(1, size)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
        pa.default_memory_pool().release_unused()


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts at ASCII white space; ``lower`` turns A-Z into a-z first.

    Null, empty and blank texts have no words."""
    texts = texts.fill_null("")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.values.dictionary_encode()
    starts, codes = lists.offsets.to_numpy().astype(np.int64), coded.indices.to_numpy()
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        real = codes != blank
        starts = np.concatenate(([0], np.cumsum(real)))[starts]
        codes = codes[real]
    return Words(starts - starts[0], codes, coded.dictionary)


def plain_words(texts: pa.Array) -> Words:
    """Runs of letters, digits and non-ASCII characters, in lower case; null texts have none."""
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2][ends[0]:ends[-1]].to_pybytes().translate(_PLAIN)
    return words_of(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(content)), lower=False)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs [start, start + length), one run after the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
