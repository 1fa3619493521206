"""Repeated passages against a plain search over all windows."""

import random
import re

from panora.llm.substrings import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string"


def expected(rows, window=13):
    first = {}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(out)


def found(df):
    return sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in df.collect())


def test_equals_plain_search(spark):
    rng = random.Random(5)
    words = ["a", "b", "ça", " x", "long" * 9]
    shared = [" ".join(rng.choices(words, k=rng.randint(8, 40))) for _ in range(12)]
    rows = []
    for doc in range(150):
        pieces = [rng.choice(shared) if rng.random() < 0.5 else " ".join(f"w{rng.random()}" for _ in range(rng.randint(0, 30))) for _ in range(3)]
        rows.append((doc * 7 % 151, rng.choice([" ", "\n", "\t \x0b"]).join(pieces), "old"))
    rows += [(500, None, None), (501, "", None), (502, " \n", None), (503, rows[0][1], None), (503, rows[0][1], None), (504, "one two", None), (505, "one two", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    result = remove_repeated_passages(df)
    assert found(result) == expected(rows)
    assert result.columns == ["doc_id", "text", "n_words", "n_removed"]


def test_many_parts_give_the_same(spark, monkeypatch):
    rng = random.Random(6)
    shared = " ".join(f"s{i}" for i in range(60))
    rows = [(i, " ".join([f"x{rng.random()}", *shared.split()[rng.randint(0, 30) : rng.randint(31, 60)], f"y{i}"]), None) for i in range(120)]
    monkeypatch.setattr("panora.llm.substrings.part_count", lambda *_: 9)
    assert found(remove_repeated_passages(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
