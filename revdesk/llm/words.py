"""Words of an Arrow text column as flat numpy arrays.

A word is a run of characters other than the space and the controls tab to
carriage return.  One row's words are contiguous, and rows keep their order, so
statistics per document are sums over slices.  Null and empty texts have no
words.  Words are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 19

_BATCH_ROWS, _USUAL_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class Words(NamedTuple):
    """Words of rows ``first`` to ``first + len(bounds) - 1`` of a batch.

    ``bounds[i]:bounds[i + 1]`` are the words of the i-th of these rows;
    ``start`` and ``end`` index ``data``, whose i-th text begins at
    ``offsets[i]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def send_short_batches(spark: SparkSession) -> None:
    """Let fewer rows go to Python at once: whole texts are long rows, and both sides hold a batch in memory.

    A number that the session was given is kept.
    """
    if spark.conf.get(_BATCH_ROWS) == _USUAL_ROWS:
        spark.conf.set(_BATCH_ROWS, "1000")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or a control from tab to carriage return."""
    return _IS_SPACE[data]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text offsets) of runs of whole rows of about ``block_bytes``; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def slice_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each slice, from one running sum over the block."""
    powers = _powers(_FACTOR, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, out=total[1:])
    return mix((total[end] - total[start]) * _powers(_INVERSE, len(data))[start] + (end - start).astype(np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def _powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor`` modulo 2**64, kept for blocks of the usual size."""
    kept = _POWERS.get(factor)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, 1), factor, np.uint64)
        steps[0] = 1
        kept = np.multiply.accumulate(steps)
        if n <= 2 * BLOCK_BYTES:
            _POWERS[factor] = kept
    return kept[:n]


def word_blocks(texts: pa.Array, lower: bool, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every row, in blocks of whole rows; ``lower`` lower-cases A to Z first."""
    for first, data, offsets in text_blocks(texts, block_bytes):
        if lower:
            data = _LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_IS_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        start = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
        end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
        bounds = np.searchsorted(start, offsets)
        yield Words(first, data, offsets, bounds, start, end, slice_hashes(data, start, end))


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Parts of ``data`` as strings; they must ascend without overlapping."""
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    taken = data[np.cumsum(change[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)).cast(pa.string())


def select_words(block: Words, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text of ``block``, joined by single spaces."""
    words = np.flatnonzero(kept)
    start, end = block.start[words], block.end[words]
    # A text's last kept word has no space after it; the others have one in the data already.
    text = np.searchsorted(block.bounds, words, "right")
    more = np.zeros(len(words), bool)
    more[:-1] = text[1:] == text[:-1]
    change = np.zeros(len(block.data) + 2, np.int8)
    np.add.at(change, start, 1)
    np.add.at(change, end + more, -1)
    taken = np.cumsum(change[:-2], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(taken)])[block.offsets]
    data = block.data[taken]
    data[_IS_SPACE[data]] = 32
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words of one text; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(_FACTOR) + words[i : i + len(out)])
    return out


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys, a position of each, and the place of every key among them."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return keys[order[new]], order[new], place
