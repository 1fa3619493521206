"""Language profiles: n-gram counts, distances and accuracy on held-out documents."""

import os
from collections import Counter

from panora.llm import language
from panora.llm.jobs import language_job
from panora.llm.language import count_grams, identify_language, learn_profiles


def plain_counts(text):
    joined = "".join(c if c.isalpha() else " " for c in f" {text} ".lower())
    joined = f" {' '.join(joined.split())} " if joined.split() else " "
    grams = Counter(joined[i : i + n] for n in (1, 2, 3) for i in range(len(joined) - n + 1))
    grams = {g: n for g, n in grams.items() if g != " " and not (len(g) == 3 and g[1] == " ")}
    return {sum(ord(c) << 21 * (len(g) - 1 - i) for i, c in enumerate(g)): n for g, n in grams.items()}


def test_gram_counts(monkeypatch):
    texts = ["", "a", "Ça va,  très bien!\n42 été", "x " * 50, "日本語 ß"]
    for size in (1 << 20, 7):  # 7: texts are counted in slices
        monkeypatch.setattr(language, "_SLICE", size)
        for text in texts:
            grams, counts = count_grams(text)
            assert dict(zip(grams.tolist(), counts.tolist())) == plain_counts(text)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the", None), (4, None, "en"), (5, "12 !?", "de"), (6, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", language.F.lit("old"))
    profiles = learn_profiles(docs)
    assert sorted(profiles) == ["de", "en"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, profiles).collect()}
    assert got[1][0] == got[3][0] == "en" and got[2][0] == "de"
    assert all(got[i] == ("und", 0.0) for i in (4, 5, 6))
    assert identify_language(docs, {}).where("lang_pred != 'und'").count() == 0
    assert learn_profiles(docs.limit(0)) == {}


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_job(spark, folder).join(docs, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
