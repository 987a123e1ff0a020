"""Frequent phrases and how strongly their words belong together, by dynamic itemset counting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from switchboard.llm.words import Words, blocks, byte_set, fingerprints, mix, pack_texts, split_words, stored, text_buffers, unpack_texts
from switchboard.session import run_dir
from switchboard.sinks.tables import read_written

PIECE_ENDS = b".,;:!?\n\v\f\r"
_ends_piece = byte_set(PIECE_ENDS)
_between_words = byte_set(PIECE_ENDS + b" \t")
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32

MAX_WORDS = 4
SHARDS = 4
SHARD_SCHEMA = "lang string, text binary"
STEP_SCHEMA = "gram long, n_words int, f long"
COUNTS_SCHEMA = "lang string, phrase string, n_words int, f long"
TABLE_BYTES = 1 << 17, 1 << 25  # least and greatest size of a table of frequent phrases
RANK_GROUPS = 64                # parts of a language that are ranked on their own first


def _grams(words: Words, langs: pa.Array) -> list[np.ndarray]:
    """Fingerprints of the phrases of 1, 2, ... words that begin at each word; languages do not mix."""
    data, offsets = text_buffers(langs)
    of_text = fingerprints(data, offsets[:-1], offsets[1:])
    single = mix(words.hashes + np.repeat(mix(of_text), words.counts()))
    grams = [single]
    for n in range(1, MAX_WORDS):
        grams.append(mix(grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + single[n:]) if len(single) > n else single[:0])
    return grams


def _holds(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether a table of bits has the phrases; it may seem to have others, too."""
    words = table[(grams >> np.uint64(6)) & np.uint64(len(table) - 1)]
    return (words >> (grams & np.uint64(63)) & np.uint64(1)).astype(bool)


def _spelled(words: Words, at: np.ndarray, n: int) -> pa.Array:
    """The phrases of ``n`` words that begin at some words, in lower case and joined by one space."""
    spans = (at[:, None] + np.arange(n)).ravel()
    begin, size = words.starts[spans], words.ends[spans] - words.starts[spans] + 1  # with the byte after the word
    ends = np.cumsum(size)
    source = np.repeat(begin - ends + size, size) + np.arange(ends[-1])
    text = _lower[words.data[np.minimum(source, len(words.data) - 1)]]
    text[ends - 1] = 32
    offsets = np.append(0, ends[n - 1::n])
    text = np.delete(text, offsets[1:] - 1)  # no space after the last word
    offsets = (offsets - np.arange(len(offsets))).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, list[np.ndarray]]]:
    """Blocks of texts with their words, the piece of text that each word is in, and the phrases that begin at it."""
    for block in blocks(unpack_texts(batches), "text", 8 << 20):
        words = split_words(block.column("text"), fold_case=True, between=_between_words)
        if len(words.starts):
            text = np.repeat(np.arange(block.num_rows), words.counts())
            yield block, words, np.cumsum(_ends_piece[words.data])[words.starts] + text, _grams(words, block.column("lang"))


def _scanned(known: np.ndarray | None, done: np.ndarray | None, with_words: bool):
    """Rows of ``STEP_SCHEMA``: how often each phrase under count occurs in some texts.

    A phrase is under count once both phrases of one word less are ``known``, unless
    they were so a whole cycle ago (``done``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, piece, grams in _split(batches):
            for n in range(1, MAX_WORDS + 1):
                if n == 1:
                    under_count = grams[0][:len(words.starts) if with_words else 0]
                elif known is None or len(words.starts) < n:
                    break
                else:
                    ready = _holds(known, grams[n - 2])
                    ready = ready[:-1] & ready[1:] & (piece[:1 - n] == piece[n - 1:])
                    if done is not None:
                        before = _holds(done, grams[n - 2])
                        ready &= ~(before[:-1] & before[1:])
                    under_count = grams[n - 1][ready]
                if len(under_count):
                    gram, f = np.unique(under_count, return_counts=True)
                    yield pa.record_batch({"gram": pa.array(gram.view(np.int64)), "n_words": pa.array(np.full(len(gram), n, np.int32)), "f": pa.array(f)})
    return run


def _spelled_counts(frequent: np.ndarray):
    """Rows of ``COUNTS_SCHEMA``: the phrases that a table holds, spelled out, and all words of each text as phrase ''."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, piece, grams in _split(batches):
            langs = block.column("lang")
            sizes = pa.table({"lang": langs, "f": pa.array(words.counts())}).group_by("lang").aggregate([("f", "sum")])
            yield pa.record_batch({"lang": sizes["lang"].combine_chunks(), "phrase": pa.array([""] * len(sizes)),
                                   "n_words": pa.array(np.zeros(len(sizes), np.int32)), "f": sizes["f_sum"].combine_chunks()})
            for n in range(1, min(MAX_WORDS, len(words.starts)) + 1):
                at = np.flatnonzero(_holds(frequent, grams[n - 1]) & (piece[:len(piece) - n + 1] == piece[n - 1:]))
                if len(at):
                    _, first, f = np.unique(grams[n - 1][at], return_index=True, return_counts=True)
                    at = at[first]
                    yield pa.record_batch({"lang": langs.take(pa.array(words.owners(at))), "phrase": _spelled(words, at, n),
                                           "n_words": pa.array(np.full(len(at), n, np.int32)), "f": pa.array(f)})
    return run


def _table_size(phrases: int) -> int:
    """Words of bits in a table with two bytes for each of some phrases, within ``TABLE_BYTES``."""
    return 1 << (min(max(2 * phrases, TABLE_BYTES[0]), TABLE_BYTES[1]) // 8 - 1).bit_length()


def _add_phrases(table: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """A copy of a table of bits that also holds ``phrases``, known by their ``gram``."""
    parts = phrases.groupBy(F.expr(f"shiftrightunsigned(gram, 6) & {len(table) - 1}L").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(gram & 63 AS int)))").alias("bits")).toArrow()
    table = table.copy()
    table[parts["at"].to_numpy()] |= parts["bits"].to_numpy().view(np.uint64)
    return table


def count_phrases(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Count the phrases of up to four words, per language: rows ``(lang, phrase, n_words, f)``.

    The counts of phrases that occur at least ``least`` times are exact; of rarer ones
    only some are there.  All words of a language count as the phrase ``''`` of no words.

    The texts are dealt over four shards, which are scanned in turn, round and round.
    Words are counted from the start.  A longer phrase joins in as soon as both phrases
    of one word less have reached their share of the threshold in some shard, wherever
    the cycle stands, and leaves after one full cycle.  A phrase that is frequent
    overall reaches that share in one shard at least, so none is missed.  What is known
    to be frequent goes to the tasks as a table of bits, of 32 MB at most; the counts
    themselves stay distributed.

    All this counts fingerprints.  One more scan spells out the phrases found frequent
    and counts them as texts, so phrases with equal fingerprints do not mix.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrases")
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    (source.mapInArrow(pack_texts, SHARD_SCHEMA).withColumn("shard", F.monotonically_increasing_id() % SHARDS)
     .write.partitionBy("shard").parquet(f"{folder}/shards"))
    share, tables, step = -(-least // SHARDS), [None], 0
    while True:
        known, done = tables[-1], tables[step - SHARDS] if step >= SHARDS else None
        if step >= SHARDS and np.array_equal(known, np.zeros_like(known) if done is None else done):
            break  # every phrase has completed its cycle
        shard = read_written(spark, f"{folder}/shards/shard={step % SHARDS}", SHARD_SCHEMA)
        path = f"{folder}/counts/step={step}"
        (shard.mapInArrow(_scanned(known, done, with_words=step < SHARDS), STEP_SCHEMA)
         .groupBy("gram", "n_words").agg(F.sum("f").alias("f")).write.parquet(path))
        counted = spark.read.schema(STEP_SCHEMA).parquet(path)
        if known is None:
            known = np.zeros(_table_size(counted.count()), np.uint64)
        tables.append(_add_phrases(known, counted.where(f"f >= {share} AND n_words < {MAX_WORDS}")))
        step += 1
    steps = spark.read.schema(STEP_SCHEMA).parquet(*(f"{folder}/counts/step={i}" for i in range(step)))
    frequent = stored(steps.groupBy("gram").agg(F.sum("f").alias("f")).where(f"f >= {least}").select("gram"), "frequent_phrases")
    table = _add_phrases(np.zeros(_table_size(2 * frequent.count()), np.uint64), frequent)
    texts = read_written(spark, f"{folder}/shards", SHARD_SCHEMA + ", shard long").drop("shard")
    return texts.mapInArrow(_spelled_counts(table), COUNTS_SCHEMA).groupBy("lang", "phrase", "n_words").agg(F.sum("f").alias("f"))


def collocations(docs: DataFrame, least: int = 30, per_language: int = 2000, covered_percent: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The phrases of each language whose words belong together most: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase has two to four words of one piece of text; pieces end at punctuation and
    line ends.  Upper-case A-Z count as lower case.  ``a`` is how often the phrase occurs,
    ``l`` and ``r`` the same for its two parts at the cut where they belong together
    least, ``n`` all words of the language, and ``score`` is ``2000000 * a div (l + r)``.
    Phrases that occur fewer than ``least`` times are left out, and so are those found
    mostly, to ``covered_percent``, inside one longer phrase.

    Documents without a language count as ``und``.  Null and empty texts have no words.
    Repeated rows count each time.  Equal scores rank by ``a``, then by phrase.  A
    language without frequent phrases, and an empty table, give no rows.  Other
    columns are ignored.
    """
    counts = stored(count_phrases(docs, least, lang_col, text_col).where(f"f >= {least} OR n_words = 0"), "phrase_counts")
    sizes = counts.where("n_words = 0").select("lang", F.col("f").alias("n"))
    frequent = counts.where(f"f >= {least} AND n_words > 0")
    cuts = frequent.where("n_words > 1").selectExpr("lang", "phrase", "f AS a", "n_words", "explode(sequence(1, n_words - 1)) AS k").selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) AS first_part", "substring_index(phrase, ' ', k - n_words) AS rest")
    parts = frequent.select("lang", "phrase", "f")
    scored = (cuts.join(parts.withColumnsRenamed({"phrase": "first_part", "f": "l"}), ["lang", "first_part"])
              .join(parts.withColumnsRenamed({"phrase": "rest", "f": "r"}), ["lang", "rest"])
              .withColumn("score", F.expr("2000000 * CAST(a AS decimal(20)) div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = frequent.where("n_words > 2").selectExpr("lang", "f", "n_words", "split(phrase, ' ') AS words", "explode(sequence(2, n_words - 1)) AS size").selectExpr(
        "lang", "f", "explode(transform(sequence(1, n_words - size + 1), i -> array_join(slice(words, i, size), ' '))) AS phrase")
    covered = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = (scored.join(covered, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered_percent} * a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases, so its parts are ranked first.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    leading = kept.withColumn("rank", F.row_number().over(part)).where(f"rank <= {per_language}")
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(f"rank <= {per_language}")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
