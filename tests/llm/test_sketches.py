"""Sketches against exact sets of shingles."""

import hashlib
import random

from panora.llm import sketches
from panora.llm.sketches import edited_fingerprints


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def alike(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_all_columns_against_plain_sets(spark, monkeypatch):
    rng = random.Random(1)
    monkeypatch.setattr(sketches, "RANGE_ROWS", 7)
    texts = [None, "", " ", "one", "a b c d e", "É é 日本"] + [" ".join(rng.choices("abcdefgh", k=rng.choice([30, 90, 4000]))) for _ in range(50)]
    rows = [(i * 37 % 1009 - 100, t) for i, t in enumerate(texts)]
    rows.append((5000, texts[9]))
    ordered = sorted(rows, reverse=True)
    after = {a[0]: b[1] or "" for a, b in zip(ordered, ordered[1:] + ordered[:1])}
    got = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    prints = {}
    for doc, text in rows:
        text, row = text or "", got[doc]
        third = len(text) // 3
        edited = text[: len(text) - third] + after[doc][:third]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        limit = 1e-9 if len(shingles(text) | shingles(edited)) < 128 else 0.2
        assert abs(row.near_edited - alike(text, edited)) <= limit
        assert abs(row.near_next - alike(text, after[doc])) <= 0.2
        assert abs(row.n_shingles - len(shingles(text))) <= 0.35 * len(shingles(text)) * (len(shingles(text)) >= 128)
        assert 0 <= row.kept <= 1
        assert prints.setdefault(text.strip(), row.fingerprint) == row.fingerprint


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "x")], "doc_id long, text string").selectExpr("*", "1 as range")
    assert edited_fingerprints(docs).count() == 3
    assert edited_fingerprints(docs.limit(0)).collect() == []
