"""Phrase counts and collocations against a plain count of every run of words."""

import random
import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from panora.llm.phrases import Index, both_ways, collocations, frequent_phrases, joined_runs

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_counts(rows, longest):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    return counts, totals


def plain_collocations(counts, totals, least, most):
    for lang, of in counts.items():
        rows = []
        for phrase, a in of.items():
            if len(phrase) < 2 or a < least:
                continue
            inside = lambda long: any(long[i : i + len(phrase)] == phrase for i in range(len(long) - len(phrase) + 1))
            if any(len(q) > len(phrase) and f >= max(a, least) and inside(q) for q, f in of.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (of[phrase[:k]] * of[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


def made_up_rows():
    """Invented texts: common words, phrases that recur, odd signs, null and empty values."""
    draw = random.Random(5)
    common = ["The", "cat", "é", "sat", "on", "日本", "\x00x", "it's", "a b"]
    fixed = ["new york city", "once upon a time there was", "et cetera"]
    rows = [(None, "en"), ("", None), ("..,", "en"), ("cat", None), ("sat sat sat sat sat sat", "en")]
    for _ in range(300):
        words = [draw.choice(common + fixed) + draw.choice(["", "", "", ",", "\n", ".", "\x0b", "\t"]) for _ in range(draw.randrange(40))]
        rows.append((" ".join(words), draw.choice(["en", "en", "fr", None])))
    return rows + rows[:20]


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, phrase int").repartition(3)
    phrases, totals = frequent_phrases(docs, least=12, shard_bytes=2000)
    counts, words = plain_counts(rows, 5)
    want = {(lang, " ".join(p), len(p), n) for lang, of in counts.items() for p, n in of.items() if n >= 12}
    assert {tuple(r)[:4] for r in phrases.select("language", "phrase", "words", "n", "left", "right").collect()} == want
    assert {tuple(r) for r in totals.collect()} == set(words.items())
    got = collocations(phrases, totals, most=15).select("language", "rank", "phrase", "a", "l", "r", "n", "score")
    assert {tuple(r) for r in got.collect()} == set(plain_collocations(counts, words, 12, 15))


def test_no_rows_and_no_words(spark):
    for rows in ([], [(None, None), ("", "en"), (" .", "en")]):
        phrases, totals = frequent_phrases(spark.createDataFrame(rows, "text string, lang string"))
        assert collocations(phrases, totals).count() == 0
        assert all(r.n == 0 for r in totals.collect())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(2, 5))
def test_intervals_are_all_places_of_a_phrase(text, longest):
    text = np.array([*text, 0], np.int32)
    index, back = (Index(side, longest) for side in (text, text[::-1]))
    phrases = index.single_words()
    for length in range(1, longest + 1):
        runs = [tuple(text[i : i + length].tolist()) for i in range(len(text) - length + 1)]
        want = Counter(run for run in runs if 0 not in run)
        assert dict(zip(map(tuple, phrases.words.tolist()), phrases.count.tolist())) == want
        if length < longest:
            phrases = both_ways(index, back, phrases)


def test_runs_of_joined_pairs():
    text = np.array([1, 2, 3, 0, 4, 5, 0, 6, 7, 8, 9, 1, 2, 0], np.int32)
    assert joined_runs(text, np.array([0, 1, 4, 7, 8, 10, 11])).tolist() == [1, 2, 3, 0, 6, 7, 8, 0, 9, 1, 2, 0]
    assert not len(joined_runs(text, np.array([0, 4])))


def test_runs_of_joined_triples():
    text = np.array([1, 2, 3, 4, 0, 5, 6, 7, 0, 8, 9, 1, 2, 3, 4, 0], np.int32)
    assert joined_runs(text, np.array([0, 1, 5, 9, 10, 12]), 3).tolist() == [1, 2, 3, 4, 0, 8, 9, 1, 2, 0]


def test_one_shard_spells_out_a_phrase_of_many(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("panora.llm.phrases.run_folder", lambda *_: str(tmp_path))
    docs = spark.createDataFrame(made_up_rows(), "text string, lang string").repartition(3)
    phrases, _ = frequent_phrases(docs, least=12, shard_bytes=2000)
    assert spark.read.parquet(f"{tmp_path}/shards").count() > 5
    spelled = spark.read.parquet(*(f"{tmp_path}/of_{words}_words" for words in (1, 3, 4))).where("phrase is not null")
    assert spelled.count() == phrases.count() > 50
