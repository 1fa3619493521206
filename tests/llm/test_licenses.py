"""Licence scan against a plain search for phrases and longest common runs."""

import random

from panora.llm.licenses import PHRASES, TEMPLATES, Automaton, LicenseScanner, scan_licenses, words_of


def plain_places(text):
    words, found = [w for w, _ in words_of(text)], []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return sorted(found)


def test_automaton_knows_all_runs():
    rng = random.Random(1)
    for _ in range(60):
        lists = [rng.choices("abc", k=rng.randint(1, 9)) for _ in range(3)]
        automaton = Automaton(lists)
        for run in [rng.choices("abc", k=rng.randint(1, 5)) for _ in range(60)]:
            state = 0
            for word in run:
                state = automaton.next[state].get(word, -1) if state >= 0 else -1
            ends = {(n, i + len(run)) for n, x in enumerate(lists) for i in range(len(x)) if x[i : i + len(run)] == run}
            assert (automaton.ends[state] if state >= 0 else set()) == ends


def test_phrases_equal_plain_search():
    rng, scanner = random.Random(2), LicenseScanner(PHRASES, TEMPLATES)
    parts = ["GNU General", "public license", "Apache", "License,", "CC", "BY", "by-NC", "MIT license", "x", "the", "Ünder", "GNU General Public License"]
    for _ in range(500):
        text = " ".join(rng.choices(parts, k=rng.randint(0, 12)))
        n, places, first, last, base, labels, score = scanner.scan(text)
        expected = plain_places(text)
        assert n == len(list(words_of(text))) and places == len(expected)
        assert (first, last) == ((expected[0][0], expected[-1][0]) if expected else (None, None))
        assert base == ",".join(sorted({x for _, x in expected}))
        assert set(base.split(",")) - {""} <= set(labels.split(",")) and 0 <= score <= 1


def test_spans_survive_small_changes():
    scanner = LicenseScanner(PHRASES, TEMPLATES)
    changed = TEMPLATES["mit-notice"].replace("free of charge", "at no cost").replace("merge, ", "")
    assert "mit-notice" in scanner.scan(f"intro words {changed} more words")[5]
    assert scanner.scan("any person may use the software without the copy")[5] == ""


def test_short_notice_before_a_word_of_a_longer_one():
    scanner = LicenseScanner(PHRASES, TEMPLATES)
    for after in ("", " Some", " The", " the License"):
        labels = scanner.scan(f"Licensed under the Apache License, Version 2.0.{after} words follow")[5]
        assert "apache-2.0-short" in labels.split(","), after
    within = LicenseScanner({}, {"long": "one two three four five six", "inner": "two three four"})
    assert within.scan("one two three four five six")[5] == "inner,long"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Apache  License"), (3, "Apache  License")], "doc_id long, text string").selectExpr("*", "'old' as score")
    got = sorted(tuple(r) for r in scan_licenses(docs).drop("text").collect())
    assert got[:2] == [(1, 0, 0, None, None, "", "", 0.0), (2, 0, 0, None, None, "", "", 0.0)]
    assert got[2] == got[3] and got[2][:7] == (3, 2, 1, 0, 0, "apache", "apache")
    assert scan_licenses(docs.limit(0)).collect() == []
