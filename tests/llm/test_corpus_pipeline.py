"""The pipeline's stages on a small table: what each keeps, and that columns stay the same."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    total = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.7 * docs.count() <= kept.count() <= docs.count()
        docs = kept
    last = corpus_pipeline.run(spark, folder)
    assert 0.5 * total < last.count() == docs.count()
    assert last.where("not lossless").count() == 0


def test_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(1, None, "en", "s", 0), (2, "", None, None, 0), (3, "the words and the words", "en", None, None), (3, "the words and the words", "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, folder)
        assert [r.doc_id for r in table.collect()] in ([3], [])


def test_languages_that_no_label_teaches(spark):
    rows = [(1, "the words and the words", "en"), (2, "слова и слова", None), (3, "more words", None), (4, "12 !", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for table, kept in ((docs, [1, 3]), (docs.withColumn("lang", F.lit(None).cast("string")), [1, 2, 3])):
        assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, table, "").collect()) == kept


def test_missing_and_shared_ids_cost_no_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("oak", "elm", "ash", "fir")]  # made up for the test
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[2]), (None, f"{texts[0]} {item}"), (7, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' as key")
    clean = corpus_pipeline.without_benchmark_items(spark, docs, folder)
    assert sorted(clean.collect(), key=str) == sorted(docs.collect()[:5], key=str)
    kept = corpus_pipeline.one_of_each_group(spark, clean, folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(*r, "mine") for r in rows[:4]], key=str)
