"""The stages of the corpus pipeline on the odd rows that documents can have."""

import pyarrow as pa

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, row int"
PROSE = "the river runs past {} stones and the old mill where {} people wait for the evening boat to come in from the {} coast"


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    spark.createDataFrame([(1, "an item of the benchmark that nobody should train on at all today")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(i, PROSE.format(i * 7, i * 13, i * 17), "en", "s", 100, "x", 1) for i in range(10, 20)]
    odd = [(1, clean[0][1], None, None, None, None, None), (2, "so an item of the benchmark that nobody should train on at all today then", "en", None, 9, None, 2),
           (3, "password = 'madeupvalue123' for tests", "en", "s", 37, "y", 3), (4, None, None, None, None, None, None), (5, "1 2 3", "en", "s", 5, "z", 4)]
    docs = spark.createDataFrame(clean + odd + clean[:1], COLUMNS)
    kept = {}
    for name, stage in pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        assert name == "tokens" or docs.columns == before.columns
        if name == "secrets":
            hidden = docs.where("doc_id = 3").first()
            assert hidden.text == "[SECRET]' for tests" and hidden.n_chars == len(hidden.text)
    assert kept["language"] == [1, 2, 3, 10, *range(10, 20)]
    assert kept["near duplicates"] == [1, 2, 3, *range(11, 20)]
    assert kept["benchmark"] == kept["tokens"] == [1, 3, *range(11, 20)]


def test_texts_without_letters_go_even_if_no_document_has_a_language(spark):
    rows = [(1, "words"), (2, None), (3, "1 2 !"), (4, "漢字"), (5, "")]
    docs = spark.createDataFrame([(i, text, None) for i, text in rows], "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in pipeline.keep_languages(spark, docs, "").collect()) == [(1, "words", None), (4, "漢字", None)]


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(2000, numPartitions=1).selectExpr("id AS doc_id", "repeat('made up ', 2000) AS text", "CAST(NULL AS string) AS lang")
    pipeline.keep_languages(spark, docs, "")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    assert docs.mapInArrow(sizes, "size long").agg({"size": "max"}).first()[0] < 5 << 20
