"""The operators with production settings, as functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from switchboard.llm import byte_bpe, language_model, line_quality, secrets
from switchboard.llm.collocations import collocations
from switchboard.llm.decontamination import find_items
from switchboard.llm.jaccard_join import near_duplicates
from switchboard.llm.main_text import extract_main_text
from switchboard.llm.ranked_search import build_index, search
from switchboard.llm.repeated_passages import remove_repeated_passages
from switchboard.llm.url_rules import judge_urls
from switchboard.llm.warc import read_archives, write_archives
from switchboard.session import run_dir

TRAINING_TEXTS = 1200  # labelled texts per class that a classifier learns from, at most

URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = _read(spark, folder, "documents")
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 = 0")
    network = language_model.train(language_model.sample_texts(docs.where(~held_out), "text", "lang", TRAINING_TEXTS))
    return (language_model.predict(docs, network).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(_read(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words found elsewhere."""
    return remove_repeated_passages(_read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as counts per known format and positions."""
    found = secrets.find_secrets(_read(spark, folder, "documents"))
    counts = [F.expr(f"CAST(size(filter(base_spans, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind, *_ in secrets.BASE_KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(secrets.spans_text("base_spans"), 256).alias("base_sha256"),
                        secrets.spans_text("spans").alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, and report the records as read back."""
    pages, archives = _read(spark, folder, "pages"), run_dir(spark, "warc")
    id_type = pages.schema["page_id"].dataType
    chunks = read_archives(write_archives(pages, archives, "2025-01-01T00:00:00Z"), archives, with_data=False)
    return chunks.where("is_last").select(F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                          F.col("refers_to").cast(id_type).alias("refers_to"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether to keep it."""
    docs = _read(spark, folder, "documents")
    model = line_quality.train(line_quality.sample_labelled(docs, _read(spark, folder, "labels"), TRAINING_TEXTS))
    return line_quality.judge(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them again, as digests."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(_read(spark, folder, "documents"), ranks), ranks)
    return decoded.select(F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return find_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(_read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without menus, adverts and other boilerplate."""
    pages = _read(spark, folder, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return extract_main_text(pages, id_col="page").select("id.*", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    index, n_docs = build_index(_read(spark, folder, "documents"))
    return search(index, n_docs, _read(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_read(spark, folder, "documents"))
