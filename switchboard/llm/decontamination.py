"""Benchmark items inside documents, by MinHash over windows of the items' own size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from switchboard.llm.words import blocks, split_words

HASHES = 48
ITEMS_PER_PASS = 50_000  # what one pass over the documents broadcasts at most

_factors = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def _hashed(prints: np.ndarray, which: int) -> np.ndarray:
    return ((prints * _factors[which]) >> np.uint64(32)).astype(np.uint32)


def _unit(size: int) -> int:
    """Half the next power of two: an item of this many shingles fits in two units."""
    return max(1, 1 << max(0, (size - 1).bit_length() - 1))


class _Index:
    """Signatures of some items by size class, and their shingles for the final check."""

    def __init__(self, texts: list[str], words: int):
        cut = split_words(pc.utf8_lower(pa.array(texts, pa.string())))
        at, prints = cut.windows(words)
        first = np.searchsorted(at, cut.bounds)
        self.shingles = [np.unique(prints[a:b]) for a, b in zip(first, first[1:])]
        members: dict[int, list[int]] = {}
        for i, own in enumerate(self.shingles):
            if len(own):
                members.setdefault(_unit(int(first[i + 1] - first[i])), []).append(i)
        self.short = {}  # by number of words: sorted fingerprints and their items
        counts = cut.counts()
        for size in range(1, words):
            items = np.flatnonzero(counts == size)
            if len(items):
                own = cut.windows(size)
                whole = own[1][np.searchsorted(own[0], cut.bounds[items])]
                order = np.argsort(whole, kind="stable")
                self.short[size] = whole[order], items[order]
        self.classes = {}
        for unit, items in sorted(members.items()):
            tables = []
            for which in range(HASHES):
                lowest = np.array([_hashed(self.shingles[i], which).min() for i in items])
                order = np.argsort(lowest, kind="stable")
                known = np.zeros(1 << 16, bool)
                known[lowest & 0xFFFF] = True
                tables.append((lowest[order], np.array(items)[order], known))
            self.classes[unit] = tables

    def candidates(self, prints: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(first, last, item)``: shingle ranges that share a lowest hash with an item."""
        if not self.classes or not len(prints):
            return
        largest = max(self.classes)
        padded = np.full(-(-len(prints) // largest) * largest, np.iinfo(np.uint32).max, np.uint32)
        for which in range(HASHES):
            padded[:len(prints)] = _hashed(prints, which)
            low, width = padded, 1
            while True:
                if width in self.classes:
                    # Three units, one further each time: any run of two units lies in one window.
                    wide = np.append(low, low[-1:].repeat(2))
                    window = np.minimum(np.minimum(wide[:-2], wide[1:-1]), wide[2:])
                    values, items, known = self.classes[width][which]
                    for w in np.flatnonzero(known[window & 0xFFFF]):
                        for k in range(*np.searchsorted(values, [window[w], window[w] + np.uint64(1)])):
                            yield w * width, min(len(prints), (w + 3) * width) - 1, int(items[k])
                if width == largest:
                    break
                low, width = np.minimum(low[::2], low[1::2]), 2 * width


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Documents that hold ``percent`` or more of an item's distinct word shingles.

    Returns ``(id, item_id, item_shingles, found_shingles)``, a row per input row and
    item found.  A short item has next to nothing in common with a long document,
    so items are put into classes of similar size, and documents are compared
    window by window, regardless of case, each window one and a half times as long as the largest item
    of the class.  A window is a candidate if any of ``HASHES`` lowest hashes equals
    the item's; at the threshold a true match is missed about once in 300,000
    times.  Candidates are confirmed on the exact shingles of the whole document.

    Items go to the tasks in blocks of about ``ITEMS_PER_PASS``, with one pass over
    the documents each.  Null texts match nothing.  An item of fewer than ``words``
    words is a single shingle of its own length, found wherever these words follow
    each other.  Repeated items count once, repeated
    documents once per row; null ids are kept, other columns ignored.  Empty tables
    give an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    bench = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where("text IS NOT NULL").distinct()
    schema = T.StructType([source.schema["id"], bench.schema["item_id"], *T.StructType.fromDDL("item_shingles long, found_shingles long").fields])
    passes = max(1, -(-bench.count() // ITEMS_PER_PASS))
    found = None
    for part in range(passes):
        rows = bench.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        search = _search([row.item_id for row in rows], [row.text for row in rows], words, percent, to_arrow_type(bench.schema["item_id"].dataType))
        one = source.mapInArrow(search, schema)
        found = one if found is None else found.unionByName(one)
    return found


def _search(names: list, texts: list[str], words: int, percent: int, name_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(texts, words)
        for block in blocks(batches, "text", 1 << 20):
            cut = split_words(pc.utf8_lower(block.column("text")))
            at, prints = cut.windows(words)
            first = np.searchsorted(at, cut.bounds)
            pairs = set()
            for a, b, item in set(index.candidates(prints)):
                pairs.update((doc, item) for doc in range(*(np.searchsorted(first, [a, b], "right") - [1, 0])))
            rows = []
            for doc, item in sorted(pairs):
                own = index.shingles[item]
                shared = int(np.isin(own, prints[first[doc]:first[doc + 1]]).sum())
                if 100 * shared >= percent * len(own):
                    rows.append((doc, item, len(own), shared))
            for size, (values, items) in index.short.items():
                at, prints = cut.windows(size)
                held = np.isin(prints, values)
                for doc, whole in sorted(set(zip(cut.owners(at[held]).tolist(), prints[held]))):
                    rows.extend((doc, int(item), 1, 1) for item in items[np.searchsorted(values, whole):np.searchsorted(values, whole, "right")])
            if rows:
                doc, item, size, shared = zip(*rows)
                yield pa.record_batch({"id": block.column("id").take(pa.array(doc)), "item_id": pa.array([names[i] for i in item], name_type),
                                       "item_shingles": pa.array(size, pa.int64()), "found_shingles": pa.array(shared, pa.int64())})
    return run
