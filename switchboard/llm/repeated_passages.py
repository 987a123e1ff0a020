"""Passages that occur more than once in a corpus, located by phrase automata and removed."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from switchboard.llm.words import Words, blocks, mix, pack_texts, split_words, unpack_texts, with_id

SEED_WORDS = 8
BLOCK_BYTES = 2 << 20  # text per automaton; its phrases are passages of that text
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding(x: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``n`` neighbouring values."""
    width = 1
    while 2 * width <= n:
        x = pick(x[:-width], x[width:])
        width *= 2
    return pick(x[:len(x) - (n - width)], x[n - width:]) if n > width else x


def _window_seeds(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and seed of each window, and where seeds were chosen.

    A window's seed is the lowest fingerprint of its ``SEED_WORDS``-word runs.
    Equal windows have equal seeds, and neighbouring windows mostly share one, so
    there are far fewer seeds than windows.
    """
    at, prints = words.windows(window)
    if not len(at):
        return at, prints, prints, at
    runs, run_prints = words.windows(SEED_WORDS)
    every = np.full(len(words.hashes), _NONE)
    every[runs] = run_prints
    span = window - SEED_WORDS + 1
    seeds = _sliding(every, span, np.minimum)[at]
    by_start = np.zeros(len(every) + span - 1, np.uint64)
    by_start[at + span - 1] = seeds
    chosen = np.flatnonzero((_sliding(by_start, span, np.maximum) == every) & (every != _NONE))
    return at, prints, seeds, chosen


def _counted(keys: pa.Array, owners: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Rows ``(h, k, n)``: each fingerprint of a text once, with its count."""
    order = np.argsort(prints ^ mix(owners.astype(np.uint64)), kind="stable")
    owners, prints = owners[order], prints[order]
    first = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (prints[1:] != prints[:-1])))
    return pa.record_batch({"h": pa.array(prints[first].view(np.int64)), "k": keys.take(pa.array(owners[first])),
                            "n": pa.array(np.diff(np.append(first, len(owners))))})


def _seed_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = split_words(block.column("text"))
            *_, chosen = _window_seeds(words, window)
            if len(chosen):
                runs, prints = words.windows(SEED_WORDS)
                yield _counted(block.column("k"), words.owners(chosen), prints[np.searchsorted(runs, chosen)])
    return run


def _listed(column: pa.Array) -> np.ndarray:
    """All values of a list column, sorted and distinct."""
    return np.unique(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)


def _window_rows(window: int):
    """The windows whose seed occurs elsewhere; no other can."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(unpack_texts(batches), "text"):
            words = split_words(block.column("text"))
            at, prints, seeds, _ = _window_seeds(words, window)
            known = np.isin(seeds, _listed(block.column("hs")))
            if known.any():
                yield _counted(block.column("k"), words.owners(at[known]), prints[known])
    return run


def _covered(words: Words, window: int, confirmed: np.ndarray) -> np.ndarray:
    """Mark the words that lie in an occurrence of a confirmed passage.

    Confirmed windows that follow each other form one phrase.  The phrases go into
    an automaton in which a character stands for a word; every text is then read
    through it once.  Two words may share a character, so each spelling keeps a
    source for every phrase that has it, and matches are compared with these.
    """
    steps = np.zeros(len(words.hashes) + 1, np.int64)
    at, prints = words.windows(window)
    at = at[np.isin(prints, confirmed)]
    if not len(at):
        return steps[:-1] > 0
    owner = words.owners(at)
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner) != 0)) + 1
    firsts, lasts = at[np.append(0, breaks)], at[np.append(breaks - 1, len(at) - 1)] + window
    letters = (words.hashes % np.uint64(1_000_000) + np.uint64(0x10000)).astype(np.uint32)
    spell = lambda a, b: letters[a:b].tobytes().decode("utf-32-le")
    same = lambda a, source, n: a == source or np.array_equal(words.hashes[a:a + n], words.hashes[source:source + n])
    automaton, phrases = ahocorasick.Automaton(), {}
    for a, b in zip(firsts.tolist(), lasts.tolist()):
        sources = phrases.setdefault(spell(a, b), [])
        if not any(same(a, source, b - a) for source in sources):
            sources.append(a)
    for spelled, sources in phrases.items():
        automaton.add_word(spelled, (sources, len(spelled)))
    automaton.make_automaton()
    for i in np.unique(owner).tolist():
        begin, end = int(words.bounds[i]), int(words.bounds[i + 1])
        for last, (sources, n) in automaton.iter(spell(begin, end)):
            a = begin + last + 1 - n
            if any(same(a, source, n) for source in sources):
                steps[a] += 1
                steps[a + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    index = np.flatnonzero(kept)
    per_text = np.searchsorted(index, words.bounds)
    length = words.ends[index] - words.starts[index] + 1
    filled = per_text[1:] > per_text[:-1]
    length[per_text[1:][filled] - 1] -= 1  # no space after a text's last word
    ends = np.append(0, np.cumsum(length))
    take = np.repeat(words.starts[index] - ends[:-1], length) + np.arange(ends[-1])
    out = np.append(words.data, np.uint8(32))[take]
    spaces = np.ones(len(index), bool)
    spaces[per_text[1:][filled] - 1] = False
    out[ends[1:][spaces] - 1] = 32
    return pa.Array.from_buffers(pa.large_string(), len(per_text) - 1, [
        None, pa.py_buffer(ends[per_text].astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())


def _clean_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(unpack_texts(batches), "text", BLOCK_BYTES):
            words = split_words(block.column("text"))
            gone = _covered(words, window, _listed(block.column("hs")))
            removed = np.append(0, np.cumsum(gone))
            yield pa.record_batch({"id": block.column("id"), "n_words": pa.array(words.counts()),
                                   "n_removed": pa.array(np.diff(removed[words.bounds])), "kept_text": _joined(words, ~gone)})
    return run


def _recurring(rows: DataFrame) -> DataFrame:
    """Per text, the fingerprints that occur at least twice in all texts: ``(k, hs)``."""
    twice = rows.groupBy("h").agg(F.sum("n").alias("n")).where("n > 1").select("h")
    return rows.select("h", "k").join(twice, "h").groupBy("k").agg(F.collect_set("h").alias("hs"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Remove every word that lies in a passage found more than once.

    A passage is ``window`` or more consecutive words of one text whose sequence
    also starts elsewhere, in another document or the same one.  All copies lose
    it, the first included.  Returns ``(id, n_words, n_removed, kept_text)`` per
    row; kept words are joined by one space.

    Recurring passages are confirmed in two counts over all texts: first of sparse
    seeds, then of the windows around seeds that recur.  Each block of documents
    compiles the passages confirmed for it into one automaton and reads its texts
    through it, so an automaton is never larger than the text it serves.

    Null, empty and short texts lose nothing; a null text has no words.  Repeated
    rows are copies, hence lose all their windows.  An empty table gives an empty
    result.  Null ids are kept, other columns ignored.
    """
    if window < SEED_WORDS:
        raise ValueError(f"a window has at least {SEED_WORDS} words")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("k", F.xxhash64("text"))
    shape = "h long, k long, n long"
    seeds = _recurring(texts.select("k", "text").mapInArrow(_seed_rows(window), shape))
    # Both joins below take the same columns by the same key, so the texts are shuffled once.
    packed = texts.mapInArrow(pack_texts, T.StructType([texts.schema["id"], T.StructField("text", T.BinaryType()), T.StructField("k", T.LongType(), False)]))
    windows = packed.join(seeds, "k").select("id", "text", "k", "hs").mapInArrow(_window_rows(window), shape)
    return (packed.join(_recurring(windows), "k", "left").select("id", "text", "k", "hs")
            .mapInArrow(_clean_rows(window), with_id(texts, "n_words long, n_removed long, kept_text string")))
