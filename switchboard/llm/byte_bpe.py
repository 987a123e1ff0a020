"""Byte-level BPE encoding by automaton and backtracking, and decoding."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from switchboard.llm.words import blocks, with_id

# The split pattern that belongs to the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_PIECES = 400_000
CACHED_LENGTH = 48
BLOCK_BYTES = 1 << 20
_NEVER = 1 << 60


def read_ranks(path: str) -> bytes:
    """A rank file (lines of base64 token and rank), as found on the machine that plans the job."""
    with open(path, "rb") as file:
        return file.read()


class Borders(dict):
    """Whether two tokens can stand side by side, by pair; works out what it lacks.

    They can if merging the bytes of both gives the same two tokens.  Only the
    parts at the border matter: each grows by its own merges, in order of rank,
    unless the two can merge with each other first.
    """

    def __init__(self, ids: dict[str, int]):
        super().__init__()
        self.ids = ids
        self.lefts: dict[str, list[tuple[str, int]]] = {}   # parts at a token's left end, and the ranks they merge at
        self.rights: dict[str, list[tuple[str, int]]] = {}

    def add(self, token: str, rank: int, halves: list[str]) -> None:
        for edge, half in ((self.lefts, halves[0]), (self.rights, halves[-1])):
            edge[token] = ([*edge[half][:-1], (half, rank)] if len(halves) == 2 else []) + [(token, _NEVER)]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        lefts, rights = iter(self.rights[pair[0]]), iter(self.lefts[pair[1]])
        (a, own_left), (b, own_right) = next(lefts), next(rights)
        fit = True
        while fit and not own_left == own_right == _NEVER:
            across = self.ids.get(a + b, _NEVER)
            if across < own_left and across <= own_right:
                fit = False
            elif own_left <= own_right:
                a, own_left = next(lefts)
            else:
                b, own_right = next(rights)
        fit = fit and a + b not in self.ids
        if len(self) < CACHED_PIECES:
            self[pair] = fit
        return fit


class Encoder(dict):
    """Token ids of text pieces, as packed 32-bit integers; a dictionary that works out what it lacks.

    Bytes are written as Latin-1 characters, so one automaton over strings finds
    every vocabulary entry in a piece.  The encoding is built from the longest
    entry at each position.  A choice stands if it fits the token before it,
    as remembered in ``fits``; otherwise the next shorter entry is tried, then the previous choice.  A
    prefix has one valid encoding, so a position that failed is never tried
    again, which keeps the work linear in the length of the piece.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ids = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.fits = Borders(self.ids)
        self.automaton = ahocorasick.Automaton()
        for token, rank in sorted(self.ids.items(), key=lambda item: item[1]):
            halves = self.halves(token)
            if len(halves) > 2:
                continue  # merging never makes this token
            self.automaton.add_word(token, token)
            self.fits.add(token, rank, halves)
        self.shorter = {token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.automaton), "")
                        for token in self.automaton}
        self.automaton.make_automaton()

    def halves(self, token: str) -> list[str]:
        """The two parts that the last merge of a token joins; more if it can't be merged."""
        parts = list(token)
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            low = min(ranks)
            if low == _NEVER:
                break
            i = ranks.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def encode(self, text: str) -> list[int]:
        """Ids of one piece, written as Latin-1 characters."""
        if (whole := self.ids.get(text)) is not None:
            return [whole]
        longest, shorter, fits = self.automaton.iter_long, self.shorter, self.fits
        chosen = [token for _, token in longest(text)]
        if all(map(fits.__getitem__, zip(chosen, chosen[1:]))):
            return [self.ids[token] for token in chosen]
        chosen.clear()
        failed = set()
        at, end = 0, len(text)
        token = next(longest(text))[1]
        while at < end:
            before = chosen[-1] if chosen else None
            while token and (at + len(token) in failed or before and not fits[before, token]):
                token = shorter[token]
            if token:
                chosen.append(token)
                at += len(token)
                token = next(longest(text, at))[1] if at < end else ""
            else:
                failed.add(at)
                at -= len(before)
                token = shorter[chosen.pop()]
        return [self.ids[token] for token in chosen]

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.encode(piece.encode().decode("latin-1"))).tobytes()
        if len(self) < CACHED_PIECES and len(piece) <= CACHED_LENGTH:
            self[piece] = ids  # the first to come include the frequent ones
        return ids


_encoders: dict[int, Encoder] = {}


def _encoder(ranks: bytes) -> Encoder:
    """One encoder per worker process and vocabulary."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders[key] = Encoder(ranks)
    return _encoders[key]


def _pieces(pattern: regex.Pattern, text: str) -> Iterable[str]:
    return pattern.findall(text) if len(text) < 1 << 22 else (m[0] for m in pattern.finditer(text))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: ``(id, token_ids)``.

    Each match of ``pattern`` is encoded on its own, without special tokens.
    Null and empty texts have no tokens.  Rows are handled one by one, so repeated
    rows, null ids and an empty table need no care; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = _encoder(shared.value), regex.compile(pattern)
        for block in blocks(batches, "text", BLOCK_BYTES):
            ids = [np.frombuffer(b"".join(map(encoder.__getitem__, _pieces(split, text or ""))), np.int32)
                   for text in block.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.record_batch({"id": block.column("id"), "token_ids": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, with_id(source, "token_ids array<int>"))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to ``(id, token_ids)``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in shared.value.splitlines() if line)}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        size = np.array([len(t) for t in table])
        begin = np.append(0, np.cumsum(size))
        letters = np.frombuffer(b"".join(table), np.uint8)
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                lists = part.column("token_ids")
                ids = lists.flatten().to_numpy()
                ends = np.append(0, np.cumsum(size[ids]))
                take = np.repeat(begin[ids] - ends[:-1], size[ids]) + np.arange(ends[-1])
                per_text = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
                decoded = pa.Array.from_buffers(pa.binary(), len(lists), [
                    None, pa.py_buffer(ends[per_text].astype(np.int32)), pa.py_buffer(letters[take])])
                yield pa.record_batch({"id": part.column("id"), "token_ids": lists, "decoded": decoded})

    return encoded.mapInArrow(run, with_id(encoded, "token_ids array<int>, decoded binary"))
