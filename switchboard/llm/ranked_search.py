"""Ranked lexical search over an inverted index whose documents are grouped by length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from switchboard.llm.words import blocks, byte_set, pack_texts, split_words, stored, unpack_texts, with_id

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
NOT_IN_TERMS = byte_set(b for b in range(128) if not chr(b).isalnum())

LENGTH_WEIGHT = 25          # per cent of the length normaliser that follows the document's length
DOCS_PER_SLICE = 100_000    # a length that many documents share is dealt over one more task per so many documents
BLOCK_TERMS = 1 << 18       # a stratum is cut into blocks of about so many terms
ITEM_BYTES = 4 << 20        # text of the items searched for at a time
BOUNDS = 1 << 22            # bounds of blocks on items held at a time


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(docs, terms)``: texts with a term, and their terms."""
    for block in blocks(batches, "text"):
        n = split_words(block.column("text"), between=NOT_IN_TERMS).counts()
        yield pa.record_batch({"docs": pa.array([int((n > 0).sum())]), "terms": pa.array([int(n.sum())])})


def _with_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, n, text)`` of texts with a term, the text packed."""
    for block in blocks(batches, "text"):
        n = pa.array(split_words(block.column("text"), between=NOT_IN_TERMS).counts())
        rows = pa.record_batch({"id": block.column("id"), "n": n, "text": block.column("text")})
        yield from pack_texts([rows.filter(pc.greater(n, 0))])


def _index_block(m: int, ids: list[pa.Array], terms: list[np.ndarray]) -> dict:
    """The postings of some documents of one stratum: by term, and within it by falling term frequency."""
    docs = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    terms = np.concatenate(terms)
    order = np.lexsort((docs, terms))
    terms, docs = terms[order], docs[order]
    first = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1]))))
    tf = np.diff(first, append=len(terms))
    terms, docs = terms[first], docs[first]
    order = np.lexsort((docs, -tf, terms))
    starts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
    return {"m": m, "ids": pa.concat_arrays(ids), "terms": terms[starts].view(np.int64), "ends": np.append(starts[1:], len(terms)),
            "docs": docs[order].astype(np.int32), "tfs": tf[order].astype(np.int32)}


def _index_batch(rows: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
    def lists(name: str, of: pa.DataType) -> pa.Array:
        ends = np.cumsum([0, *(len(row[name]) for row in rows)])
        values = [row[name] if isinstance(row[name], pa.Array) else pa.array(row[name]) for row in rows]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(values).cast(of))
    return pa.record_batch({"m": pa.array([row["m"] for row in rows], pa.int64()), "ids": lists("ids", id_type),
                            "terms": lists("terms", pa.int64()), "ends": lists("ends", pa.int32()),
                            "docs": lists("docs", pa.int32()), "tfs": lists("tfs", pa.int32())})


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the index from rows ``(id, m, text)`` in the order of ``m`` and ``id``."""
    m, ids, terms, held, id_type = None, [], [], 0, None
    for block in blocks(unpack_texts(batches), "text"):
        words = split_words(block.column("text"), fold_case=True, between=NOT_IN_TERMS)
        id_type = block.column("id").type
        for i, row_m in enumerate(block.column("m").to_pylist()):
            if ids and (row_m != m or held >= BLOCK_TERMS):
                yield _index_batch([_index_block(m, ids, terms)], id_type)
                ids, terms, held = [], [], 0
            m = row_m
            ids.append(block.column("id").slice(i, 1))
            terms.append(words.hashes[words.bounds[i]:words.bounds[i + 1]].copy())
            held += len(terms[-1])
    if ids:
        yield _index_batch([_index_block(m, ids, terms)], id_type)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """Index all documents; returns the stored index and the number of documents with a term.

    A document's length enters its scores only through a whole number ``m``, about 100
    at the mean length.  Documents of equal ``m`` form a stratum, in which equal term
    frequencies weigh the same.  Each row of the index holds up to some thousand
    documents of a stratum, in the order of their ids, with their postings.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    n_docs, n_terms = source.select("text").mapInArrow(_counted, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    n_docs = n_docs or 0
    m = f"{100 - LENGTH_WEIGHT} + CAST({LENGTH_WEIGHT} * CAST(n AS decimal(38)) * {n_docs} AS decimal(38)) div {max(n_terms or 0, 1)} AS m"
    measured = source.mapInArrow(_with_lengths, with_id(source, "n long, text binary")).selectExpr("id", m, "text")
    # Documents of one length may be a large share of all, so each length is dealt over several tasks.
    slices = 1 + n_docs // DOCS_PER_SLICE
    dealt = measured.repartition("m", F.expr(f"pmod(xxhash64(id, text), {slices})")).sortWithinPartitions("m", "id")
    schema = T.StructType([T.StructField("m", T.LongType()), T.StructField("ids", T.ArrayType(source.schema["id"].dataType)),
                           *T.StructType.fromDDL("terms array<long>, ends array<int>, docs array<int>, tfs array<int>").fields])
    return stored(dealt.mapInArrow(_index, schema), "search_index"), n_docs


class _Items:
    """Texts to search for, as occurrences of the terms in ``vocabulary``."""

    def __init__(self, texts: list[str]):
        words = split_words(pa.array(texts, pa.string()), fold_case=True, between=NOT_IN_TERMS)
        self.vocabulary, self.terms = np.unique(words.hashes, return_inverse=True)
        self.bounds = words.bounds
        self.weights = np.zeros(len(self.vocabulary), np.int64)

    def weigh(self, df: dict[int, int], n_docs: int) -> None:
        for i, term in enumerate(self.vocabulary.view(np.int64).tolist()):
            if term in df:
                self.weights[i] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))


def _impact(tf: np.ndarray, m: int) -> np.ndarray:
    return 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 12 * m)


def _document_frequencies(vocabulary: np.ndarray):
    """Rows ``(term, df)`` of the wanted terms, from the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, ends in zip(batch.column("terms"), batch.column("ends")):
                at, found = _places(vocabulary, terms.values.to_numpy())
                df[found] += np.diff(ends.values.to_numpy(), prepend=0)[at]
        seen = df > 0
        yield pa.record_batch({"term": pa.array(vocabulary.view(np.int64)[seen]), "df": pa.array(df[seen])})
    return run


def _places(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a vocabulary stand among the ascending terms of a block, and which of them do."""
    terms = terms.view(np.uint64)
    at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
    found = np.flatnonzero(terms[at] == vocabulary)
    return at[found], found


class _Block:
    """A block of the index, with what each wanted term can add to a score at most."""

    def __init__(self, row: dict[str, pa.Scalar], items: _Items):
        self.m, self.ids = row["m"].as_py(), row["ids"].values
        self.docs, self.tfs = row["docs"].values.to_numpy(), row["tfs"].values.to_numpy()
        ends = row["ends"].values.to_numpy()
        at, found = _places(items.vocabulary, row["terms"].values.to_numpy())
        self.begin, self.end = (np.zeros(len(items.vocabulary), np.int64) for _ in range(2))
        self.begin[found], self.end[found] = np.concatenate(([0], ends[:-1]))[at], ends[at]
        # One impact per term frequency of the stratum serves all its documents.
        self.levels = np.unique(self.tfs)
        self.impacts = _impact(self.levels, self.m)
        highest = np.zeros(len(items.vocabulary), np.int64)
        highest[found] = _impact(self.tfs[self.begin[found]], self.m)
        self.bounds = np.add.reduceat(np.append((items.weights * highest)[items.terms], 0), items.bounds[:-1])
        self.bounds[np.diff(items.bounds) == 0] = 0

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple]:
        """The ``k`` best documents for an item, as ``(-score, id is known, id)``."""
        begin, size = self.begin[terms], self.end[terms] - self.begin[terms]
        postings = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, self.docs[postings], np.repeat(weights, size) * self.impacts[np.searchsorted(self.levels, self.tfs[postings])])
        least = max(1, int(np.partition(scores, -k)[-k]) if len(scores) > k else 1)
        found = np.flatnonzero(scores >= least)
        found = found[np.argsort(-scores[found], kind="stable")][:k]  # equal scores stay in the order of ids
        return [(-score, i is not None, i) for score, i in zip(scores[found].tolist(), self.ids.take(pa.array(found)).to_pylist())]


def _searched(items: _Items, k: int):
    """Rows ``(item, score, id)``: the best documents of a task's blocks for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in items.bounds[1:]]
        at_a_time = max(1, BOUNDS // max(1, len(best)))
        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            for first in range(0, batch.num_rows, at_a_time):
                part = batch.slice(first, at_a_time)
                held = [_Block(dict(zip(part.schema.names, row)), items) for row in zip(*part.columns)]
                bounds = np.stack([block.bounds for block in held])
                order = np.argsort(-bounds, axis=0)
                for item, top in enumerate(best):
                    terms = items.terms[items.bounds[item]:items.bounds[item + 1]]
                    weights = items.weights[terms]
                    for b in order[:, item]:
                        # The strata that can score highest come first; the others are not read once none can get in.
                        if bounds[b, item] <= 0 or len(top) == k and bounds[b, item] < -top[-1][0]:
                            break
                        top[:] = sorted(top + held[b].best(terms, weights, k))[:k]
        rows = [(item, i, -score) for item, top in enumerate(best) for score, _, i in top]
        if rows:
            item, i, score = zip(*rows)
            yield pa.record_batch({"item": pa.array(item, pa.int32()), "score": pa.array(score, pa.int64()), "id": pa.array(i, id_type)})
    return run


def search(index: DataFrame, n_docs: int, items: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of an index for every item: ``(item_id, rank, id, score)``.

    A document scores ``weight * (10**9 * tf div (1000 * tf + 12 * m))`` for each term of
    the item, repeats included.  The weight falls with the share of documents that hold
    the term, ``tf`` is how often this one does, and ``m`` is its length normaliser.
    Equal scores rank by ascending id, null ids first.  The ranking is exact: a block of
    the index is passed over only if its bound shows that it holds none of the best.

    Items are taken some megabytes of text at a time, each time over the whole index.
    Items without a term, null ones included, have no result, and neither does an empty
    index.  Repeated items are searched for once and reported once.  Repeated documents
    rank one after another.  Case matters only beyond A-Z.
    """
    spark = items.sparkSession
    items = items.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL").distinct()
    items = items.withColumn("digest", F.sha2("text", 256))
    texts = items.select("digest", "text").dropDuplicates(["digest"])
    id_field = T.StructField("id", index.schema["ids"].dataType.elementType)
    found = spark.createDataFrame([], T.StructType([*T.StructType.fromDDL("digest string, score long").fields, id_field]))
    chunks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    for chunk in range(chunks if n_docs else 0):
        rows = texts.where(F.pmod(F.xxhash64("digest"), F.lit(chunks)) == chunk).collect()
        wanted = _Items([row["text"] for row in rows])
        if not len(wanted.vocabulary):
            continue
        counts = (index.select("terms", "ends").mapInArrow(_document_frequencies(wanted.vocabulary), "term long, df long")
                  .groupBy("term").agg(F.sum("df").alias("df")).collect())
        wanted.weigh({row["term"]: row["df"] for row in counts}, n_docs)
        tops = index.mapInArrow(_searched(wanted, k), T.StructType([*T.StructType.fromDDL("item int, score long").fields, id_field]))
        digests = spark.createDataFrame([(i, row["digest"]) for i, row in enumerate(rows)], "item int, digest string")
        found = found.unionByName(tops.join(F.broadcast(digests), "item").drop("item"))
    ranks = Window.partitionBy("digest").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    best = found.withColumn("rank", F.row_number().over(ranks)).where(f"rank <= {k}")
    return items.join(best, "digest").select("item_id", "rank", "id", "score")

