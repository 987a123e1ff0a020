"""Words and word-window fingerprints of Arrow text columns, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Those are single bytes in UTF-8, so words can be cut
without decoding the text.  Fingerprints are 64 bits wide: a polynomial over a
random value per byte, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, types as T

from switchboard.session import run_dir

_SEGMENT = 1 << 18  # bytes fingerprinted at a time, so temporaries stay in the CPU cache
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACES = (9, 10, 11, 12, 13, 32)


def byte_set(values: Iterable[int]) -> np.ndarray:
    """A table that tells for each byte whether it is one of ``values``."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_is_space = byte_set(_SPACES)
_byte_value = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_folded_value = _byte_value.copy()
_folded_value[65:91] = _byte_value[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n + 1, np.uint64)
    out[0] = 1
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_POWER_COUNT = _SEGMENT + 1024
_POWERS = _powers(_BASE, _POWER_COUNT), _powers(pow(_BASE, -1, 1 << 64), _POWER_COUNT)


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for a segment of ``n`` bytes."""
    if n <= _POWER_COUNT:
        return _POWERS
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts; word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray    # uint8, the texts one after another
    texts: np.ndarray   # byte offset of each text, and the end of the last
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray  # uint64 fingerprint of each word
    bounds: np.ndarray  # index of each text's first word, and the number of words

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that each word position belongs to."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of all windows of ``n`` words within one text."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        sums = np.empty(total, np.uint64)
        for first in range(0, total, _SEGMENT):
            piece = self.hashes[first:first + _SEGMENT + n - 1]
            up, down = _powers_for(len(piece))
            run = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(piece * up[:len(piece)], out=run[1:])
            k = min(_SEGMENT, total - first)
            sums[first:first + k] = (run[n:n + k] - run[:k]) * down[:k]
        inside = np.ones(total, bool)
        for end in self.bounds[1:-1]:
            inside[max(0, end - n + 1):end] = False
        at = np.flatnonzero(inside)
        return at, mix(sums[at])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column, without copying; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit fingerprints of ascending byte spans that do not overlap."""
    values = _folded_value if fold_case else _byte_value
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _SEGMENT, "right")))
        piece = data[base:ends[last - 1]]
        up, down = _powers_for(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[:len(piece)], out=sums[1:])
        begin = starts[first:last] - base
        hashes[first:last] = (sums[ends[first:last] - base] - sums[begin]) * down[begin]
        first = last
    return mix(hashes)


def split_words(texts: pa.Array, fold_case: bool = False, between: np.ndarray = _is_space) -> Words:
    """Cut texts into words; ``fold_case`` makes fingerprints ignore the case of A-Z.

    ``between`` tells which bytes, all below 128, stand between words.
    """
    data, offsets = text_buffers(texts)
    # A sentinel space after the last byte, and "a word may start here" marks at
    # text borders, so that words end with their text.
    space = np.ones(len(data) + 1, bool)
    space[:-1] = between[data]
    border = np.ones(len(data) + 1, bool)
    border[1:] = space[:-1]
    border[offsets] = True
    starts = np.flatnonzero(border[:-1] & ~space[:-1])
    after = space[1:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    after[inner - 1] = True
    ends = np.flatnonzero(after & ~space[:-1]) + 1
    return Words(data, offsets, starts, ends, fingerprints(data, starts, ends, fold_case), np.searchsorted(starts, offsets))


def blocks(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffers(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def with_id(source: DataFrame, columns: str) -> T.StructType:
    """Output schema of a task function: the ``id`` of its input, whatever its type, and ``columns``."""
    return T.StructType([source.schema["id"], *T.StructType.fromDDL(columns).fields])


def pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the ``text`` column for a shuffle; nulls become empty texts."""
    pack = zstandard.ZstdCompressor(1).compress
    for batch in batches:
        column = batch.schema.get_field_index("text")
        packed = pa.array([pack(text.as_buffer() or b"") for text in batch.column(column)], pa.binary())
        yield batch.set_column(column, "text", packed)


def unpack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Undo ``pack_texts``, some rows at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            column = part.schema.get_field_index("text")
            yield part.set_column(column, "text", pa.array([unpack(text.as_buffer()) for text in part.column(column)], pa.binary()).cast(pa.string()))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it again: like a checkpoint, but compressed."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
