"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it
kept.  Its result is written as Parquet and read again as the next stage's ``docs``.
All stages but the last return the columns of ``docs``, extra ones included.  A
document is told from another by its id and text together, so null and repeated ids
do no harm; empty tables pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from switchboard.llm import byte_bpe, language_model, secrets
from switchboard.llm.decontamination import find_items
from switchboard.llm.jaccard_join import near_duplicates
from switchboard.llm.queries import TRAINING_TEXTS
from switchboard.session import run_dir

BATCH_BYTES = "4m"  # of rows handed to Python at a time


def _bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by size: executors hold each several times over, outside the Java heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _identity() -> Column:
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("print"))


def _identified(docs: DataFrame) -> DataFrame:
    """Whole rows beside what identifies and makes up the document."""
    return docs.select(F.struct("*").alias("row"), _identity().alias("id"), F.col("text").cast("string").alias("text"))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; a missing ``lang`` is filled in.

    Null texts and texts without a letter go; no other text is rejected, as the
    prediction only fills in a missing ``lang``.  If no row is labelled there is
    nothing to learn from, and ``lang`` stays as it is.
    """
    _bound_batches(spark)
    network = language_model.train(language_model.sample_texts(docs, "text", "lang", TRAINING_TEXTS))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*(name for name in docs.columns if name != "text")).alias("rest"), "text")
    judged = language_model.predict(rows, network, id_col="rest", keep_text=True).where("lang_pred <> 'und'")
    text = F.col("text").cast(docs.schema["text"].dataType).alias("text")
    return judged.select("id.*", text, "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep the document with the smallest id.

    Repeated rows are one document.  Documents without words have no duplicates.
    """
    _bound_batches(spark)
    first = near_duplicates(_identified(docs), id_col="id").where("id <=> component_id").select("id").distinct()
    kept = _identified(docs).join(first, "id", "left_semi").dropDuplicates(["id"])
    return kept.select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; null texts hold none."""
    _bound_batches(spark)
    held = find_items(_identified(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="id").select("id").distinct()
    return _identified(docs).join(held, "id", "left_anti").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the text by a mark; all documents stay, and ``n_chars`` follows the text."""
    found = secrets.find_secrets(_identified(docs), id_col="row")
    changed = F.size("spans") > 0
    text = F.when(changed, secrets.redact("text", "spans")).otherwise(F.col("id.text"))
    new = {"text": text, "n_chars": F.when(changed, F.length(text)).otherwise(F.col("id.n_chars"))}
    return found.select(*(new[name].cast(docs.schema[name].dataType).alias(name) if name in new else F.col("id")[name].alias(name)
                          for name in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids: ``(doc_id, n_tokens, token_ids)``; null texts have none."""
    _bound_batches(spark)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).select(F.col("id").alias("doc_id"), F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_languages),
    ("near duplicates", one_per_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
