"""Near-duplicate documents: an exact n-gram Jaccard join by prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from switchboard.llm.components import connected_components
from switchboard.llm.words import blocks, mix, split_words, stored, with_id
from switchboard.session import ensure_checkpoint_dir

# Shingles are counted in this many buckets by their hash; a set's rarest ones come first.
COUNT_BUCKETS = 1 << 20
BITMAP_WORDS = 4  # 64-bit words of the bitmap that bounds how much two sets share
LEADER_ROUNDS = 2


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text.

    A text of fewer words than a shingle has one, of all its words; a text
    without words, or a null one, has none.
    """
    cut = split_words(texts, fold_case=True)
    at, prints = cut.windows(words)
    first = np.searchsorted(at, cut.bounds)
    for i, n in enumerate(cut.counts()):
        if n >= words:
            yield np.unique(prints[first[i]:first[i + 1]])
        elif n:
            own = cut.hashes[cut.bounds[i]:cut.bounds[i + 1]]
            yield mix(np.bitwise_xor.reduce(mix(own + np.arange(n, dtype=np.uint64)), keepdims=True) + np.uint64(n))
        else:
            yield np.empty(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """One fingerprint for a whole set; equal sets, and only they, share it."""
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _bucket_counts(words: int):
    """Rows ``(bucket, n)``: shingles of a task's texts per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_BUCKETS, np.int64)
        for block in blocks(batches, "text"):
            for shingles in shingle_sets(block.column("text"), words):
                np.add.at(counts, shingles % np.uint64(COUNT_BUCKETS), 1)
        filled = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(filled.astype(np.int32)), "n": pa.array(counts[filled])})
    return run


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per shingle, by its hash.  Bits that two sets do not share stem from as many shingles, at least."""
    bits = np.zeros(BITMAP_WORDS, np.uint64)
    place = (shingles >> np.uint64(40)) % np.uint64(64 * BITMAP_WORDS)
    np.bitwise_or.at(bits, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
    return bits.view(np.int64)


def _keyed_sets(words: int, percent: int, rarity: np.ndarray):
    """Rows ``(id, n, k, prefix, bits, text)``; the last three come with the first text of a task that has the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        pack = zstandard.ZstdCompressor(1).compress
        for block in blocks(batches, "text"):
            sets = list(shingle_sets(block.column("text"), words))
            keys = [set_key(s) if len(s) else None for s in sets]
            fresh = [k is not None and not (k in seen or seen.add(k)) for k in keys]
            prefixes = [s[np.lexsort((s, rarity[s % np.uint64(COUNT_BUCKETS)]))[:len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64) if new else None
                        for s, new in zip(sets, fresh)]
            yield pa.record_batch({
                "id": block.column("id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "k": pa.array(keys, pa.int64()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "bits": pa.array([_bitmap(s) if new else None for s, new in zip(sets, fresh)], pa.list_(pa.int64())),
                "text": pa.array([pack(text.as_buffer()) if new else None for text, new in zip(block.column("text"), fresh)], pa.binary()),
            })
    return run


def _verified(words: int, percent: int):
    """Rows ``(a, b, alike)`` for pairs of classes ``(a, b, text_a, text_b)``, from the whole sets of both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                texts = [unpack(text.as_buffer()) for pair in zip(part.column("text_a"), part.column("text_b")) for text in pair]
                sets = list(shingle_sets(pa.array(texts, pa.binary()).cast(pa.string()), words))
                alike = [(100 + percent) * len(np.intersect1d(x, y, assume_unique=True)) >= percent * (len(x) + len(y)) for x, y in zip(sets[::2], sets[1::2])]
                yield pa.record_batch({"a": part.column("a"), "b": part.column("b"), "alike": pa.array(alike, pa.bool_())})
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word n-gram sets are alike.

    Returns ``(id, n_shingles, component_id)`` for every input row.  Two documents
    link when ``100 * |A & B| >= percent * |A | B|`` over their distinct shingles;
    ``component_id`` is the smallest id reachable through links.

    Equal sets are one class from the start, so copies cost nothing.  Each class
    sorts its shingles rarest first, by counts that cover all documents; only a prefix
    can hold the first shingle it shares with a partner, so classes are joined on
    prefix shingles, under length and position bounds and a bound on what bitmaps of
    the whole sets leave in common.  Each pair is verified once.  A
    group of thousands of near copies would still pair up with itself: members
    are therefore first compared with one leader per shingle, twice, and only those
    that stay apart from a shingle's main component are joined with all others.

    Null and empty texts have no shingles and link with nothing: each such row is
    its own component.  Repeated rows are equal sets.  Rows with a null id keep
    it; they take part in links, but name no component unless all ids are null.
    An empty table gives an empty result.  Other columns are ignored.  Sets are
    told apart by 64-bit fingerprints.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = source.select("text").mapInArrow(_bucket_counts(words), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(COUNT_BUCKETS, np.int64)
    rarity[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    # All that follows works on the classes found here.
    members = stored(source.mapInArrow(_keyed_sets(words, percent, rarity), with_id(
        source, "n long, k long, prefix array<long>, bits array<long>, text binary")), "members")
    classes = members.where("k IS NOT NULL").groupBy("k").agg(F.min("id").alias("first_id"))
    links = _links(spark, members.where("prefix IS NOT NULL"), words, percent)
    grouped = connected_components(links).withColumnRenamed("node", "k")
    named = classes.join(grouped, "k", "left").withColumn("component", F.coalesce("component", "k"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_class = named.join(firsts, "component").select("k", "component_id")
    return (members.select("id", "n", "k").join(by_class, "k", "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.when(F.col("k").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def _possible(percent: int, a: str, b: str) -> str:
    """Bounds on a pair whose first common shingle this is: by length, by position, and by differing bits if known."""
    differing = " + ".join(f"bit_count({a}.bits[{i}] ^ {b}.bits[{i}])" for i in range(BITMAP_WORDS))
    return (f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) AND "
            f"{100 + percent} * least({a}.n - {a}.place, {b}.n - {b}.place) >= {percent} * ({a}.n + {b}.n) AND "
            f"coalesce({100 + percent} * ({differing}) <= {100 - percent} * ({a}.n + {b}.n), true)")


def _links(spark: SparkSession, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified pairs ``(a, b)`` of classes that connect whatever all links connect."""
    # Both uses of the prefixes read the same columns, so that one exchange serves them.
    prefixes = sets.select("k", "n", F.posexplode("prefix").alias("place", "h")).repartition("h")
    several = (prefixes.groupBy("h").agg(F.min("k").alias("low"), F.max("k").alias("high"), F.max("n").alias("n"), F.max("place").alias("place"))
               .where("low < high AND n > 0 AND place >= 0").select("h"))
    prefixes = stored(prefixes.join(several, "h").select("h", "k", "n", "place").distinct(), "shared_prefixes")
    texts = stored(sets.join(prefixes.select("k").distinct(), "k", "left_semi").dropDuplicates(["k"]).select("k", "bits", "text"), "class_texts")

    def judged(pairs: DataFrame) -> DataFrame:
        packed = texts.select("k", "text")
        both = pairs.join(packed.toDF("a", "text_a"), "a").join(packed.toDF("b", "text_b"), "b")
        return both.mapInArrow(_verified(words, percent), "a long, b long, alike boolean")

    tried = spark.createDataFrame([], "a long, b long, alike boolean")
    labelled = prefixes.withColumns({"component": F.col("k"), "bits": F.lit(None).cast("array<long>")})  # bitmaps come with the components
    for turn in range(LEADER_ROUNDS + 1):
        # A shingle's main component holds most of its classes; another of them leads each time.  While all
        # are apart, the one with the fewest rarer shingles leads: the least edited of many copies.
        leaders = (labelled.groupBy("h", "component")
                   .agg(F.count("*").alias("size"), F.expr(f"min_by(struct(k, n, place, bits), xxhash64(k, {turn}))").alias("l"))
                   .groupBy("h").agg(F.count("*").alias("components"),
                                     F.expr("max_by(struct(l.k, l.n, l.place, l.bits, component), struct(size, -l.place, xxhash64(component)))").alias("l"))
                   .where("components > 1").select("h", "l.*"))
        apart = labelled.alias("x").join(leaders.alias("y"), "h").where("x.component <> y.component")
        if turn == LEADER_ROUNDS:
            apart = (apart.select("h", "x.k", "x.n", "x.place", "x.bits", "x.component").alias("x")
                     .join(labelled.alias("y"), "h").where("x.component <> y.component"))
        pairs = apart.where(_possible(percent, "x", "y")).selectExpr("least(x.k, y.k) AS a", "greatest(x.k, y.k) AS b").distinct()
        tried = tried.unionByName(stored(judged(pairs.join(tried, ["a", "b"], "left_anti")), "judged_pairs"))
        links = tried.where("alike").select("a", "b")
        if turn < LEADER_ROUNDS:
            components = connected_components(links).withColumnRenamed("node", "k")
            named = texts.join(components, "k", "left").select("k", F.coalesce("component", "k").alias("component"), "bits")
            labelled = stored(prefixes.join(named, "k"), "labelled_prefixes")
    return links
