"""Benchmark items in documents, against a plain search by edit distance."""

import random

import numpy as np
import pytest

from panora.llm import decontamination
from panora.llm.decontamination import edit_distance_within, find_benchmark_items, normalized


def plain_distance(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        diagonal, row[0] = row[0], 0
        for i, p in enumerate(pattern, 1):
            diagonal, row[i] = row[i], min(diagonal + (p != c), row[i] + 1, row[i - 1] + 1)
        best = min(best, row[-1])
    return best


def bits(codes):
    return {c: sum(1 << i for i, x in enumerate(codes) if x == c) for c in codes}


def test_distance_equals_plain_one():
    rng = random.Random(1)
    for _ in range(300):
        pattern = rng.choices([1, 2, 3], k=rng.randint(1, 20))
        text = rng.choices([1, 2, 3, 4], k=rng.randint(0, 30))
        a = rng.randrange(len(pattern))
        assert edit_distance_within(bits(pattern), a, len(pattern), text) == plain_distance(pattern[a:], text)


def test_normalized():
    assert "".join(map(chr, normalized("  Ça, va?\n\nOK 7!"))) == "ça va ok 7"
    assert [len(normalized(t)) for t in (None, "", " ?! ", "a", " a")] == [0, 0, 0, 1, 1]


def changed(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at : at + rng.randint(0, 1)] = rng.choice(["", "q", "z"])
    return "".join(chars)


@pytest.mark.parametrize("rate", [0.08, 0.2])
def test_finds_all_within_the_budget(spark, monkeypatch, rate):
    rng = random.Random(2)
    letters = "abcdefgh     "
    items = [(i, "".join(rng.choices(letters, k=rng.randint(50, 120)))) for i in range(8)] + [(90, "too short"), (91, None), (92, "")]
    docs = [(900, None), (901, ""), (902, items[0][1]), (902, items[0][1].upper()), (None, f"x {items[1][1]}")]
    for doc in range(40):
        noise = "".join(rng.choices(letters, k=50))
        docs.append((doc, noise + " " + changed(rng, rng.choice(items[:8])[1], rng.randint(0, int(180 * rate))) + " " + noise))
    expected = []
    for doc, text in docs:
        codes = normalized(text).tolist()
        for item, words in items:
            own = normalized(words).tolist()
            if len(own) >= decontamination.SHORTEST_ITEM:
                distance = plain_distance(own, codes) if len(codes) > 30 else len(own)
                if distance <= int(rate * len(own)):
                    expected.append((doc, item, distance))
    assert len(expected) > 15
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    key = lambda r: tuple((x is None, x) for x in r)
    for block, piece in ((8 << 20, 1 << 20), (500, 100)):  # small: several passes, texts in slices
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        monkeypatch.setattr(decontamination, "_SLICE", piece)
        assert sorted((tuple(r) for r in find_benchmark_items(*tables, error_rate=rate).collect()), key=key) == sorted(expected, key=key)


def test_short_items_are_found_unchanged(spark):
    items = [(1, "Who wrote Moby Dick?"), (2, "a b c d"), (3, "Moby Dick"), (4, "who wrote: Moby Dick"), (5, "What is two plus two, then?")]
    texts = ["So who wrote Moby-Dick", "who wrote moby dickens", "xa b c d", "what is two plus two then", "A b, c d a b c d", "Moby Dick", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0), (0, 4, 0), (3, 5, 0), (4, 2, 0)]
    found = find_benchmark_items(docs, spark.createDataFrame([(3, "Moby Dick"), (6, "?"), (7, None)], "item_id long, text string"), fewest_words=1)
    assert sorted(map(tuple, found.collect())) == [(0, 3, 0), (5, 3, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word " * 30)], "item_id long, text string")
    assert find_benchmark_items(docs, items).count() == 1
    assert find_benchmark_items(docs.limit(0), items).collect() == find_benchmark_items(docs, items.limit(0)).collect() == []
