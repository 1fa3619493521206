"""Quality scores: accuracy on held-out documents and defined results for odd rows."""

import os

import numpy as np

from panora.llm.jobs import quality_job
from panora.llm.quality import features, learn_quality, score_quality


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_job(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good, poor = ([r for r in rows if r.quality == q] for q in (1, 0))
    wins = sum((a.score > b.score) + (a.score == b.score) / 2 for a in good for b in poor)
    assert wins / (len(good) * len(poor)) > 0.9
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, "Good words stand here."), (4, "Good words stand here.")], "doc_id long, text string").selectExpr("*", "'old' as score")
    labels = spark.createDataFrame([(1, 0), (3, 0), (4, 1), (5, 1), (None, 1), (2, None)], "doc_id long, quality int")
    for model in (learn_quality(docs, labels), learn_quality(docs, labels.limit(0)), learn_quality(docs.limit(0), labels)):
        rows = score_quality(docs, model).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert score_quality(docs.limit(0), model).collect() == []
    assert len(features("a b")) == len(features(None))


def test_every_pair_of_labelled_documents_counts(spark):
    # made-up texts of random words; good ones tend to be longer, but not always
    draw = np.random.default_rng(1)
    texts = [" ".join(draw.choice(["one", "Two", "3", "four,"], draw.integers(5, 40) + 8 * (i % 2))) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = learn_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))
    rows = np.array([features(t) for t in texts])
    scaled, strengths = model.scaled(rows), model.strengths(rows)
    lost = 1 / (1 + np.exp(strengths[1::2, None] - strengths[::2]))
    slope = (lost.sum(1) @ scaled[1::2] - lost.sum(0) @ scaled[::2]) / lost.size - 1e-3 * model.weights
    assert np.abs(model.weights).max() > 0.1 and np.abs(slope).max() < 1e-4
    assert abs(model.threshold - np.quantile(strengths, 0.5)) < 1e-6
