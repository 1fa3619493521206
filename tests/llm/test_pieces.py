"""Piece encoding against the SentencePiece library, and exact round trips under dropout."""

import os
from collections import Counter
from itertools import groupby

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from panora.llm.jobs import PIECES_FILE
from panora.llm.pieces import Encoder, Pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
with open(MODEL, "rb") as file:
    PIECES = Pieces(file.read())
TEXTS = ["  a  b\n\nc  ", "Hello, world! don't", "日本 語 😀 x_1 ... snake_case(_)²", "\x00\t", "naïve été " * 30]


def test_without_dropout_equals_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in TEXTS:
        assert Encoder(PIECES, 0, 0.0).encode(text).tolist() == library.encode(text)


@settings(max_examples=200, deadline=None)
@given(st.text(), st.integers(0, 99), st.sampled_from([0.0, 0.1, 0.5, 1.0]))
def test_round_trip(text, seed, dropout):
    assert PIECES.decode(Encoder(PIECES, seed, dropout).encode(text).tolist()) == text


def test_dropout_varies_by_seed_and_repeats():
    text = "internationalization of representations " * 20
    cuts = [Encoder(PIECES, seed, 0.2).encode(text).tolist() for seed in (1, 2, 1)]
    assert cuts[0] == cuts[2] != cuts[1]
    assert len(Encoder(PIECES, 1, 1.0).encode("words").tolist()) == 6


def test_each_occurrence_is_cut_anew_as_by_the_library():
    times = 20_000
    end = PIECES.number["\n"] if "\n" in PIECES.number else PIECES.byte[10]
    ids = Encoder(PIECES, 3, 0.1).encode("\n".join([" words"] * times)[1:]).tolist()
    cuts = Counter(tuple(group) for ends, group in groupby(ids, end.__eq__) if not ends)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    sentencepiece.set_random_generator_seed(1)
    expected = Counter(tuple(library.encode("words", enable_sampling=True, alpha=0.1)) for _ in range(times))
    assert cuts.total() == times and len(cuts) > 2
    assert all(abs(cuts[cut] - expected[cut]) < 0.015 * times for cut in cuts | expected)


def test_long_runs_and_parts_of_long_texts_are_cut_alike(monkeypatch):
    texts = [*TEXTS, None, "", "internationalization, of (some) representations. " * 50, "=" * 500, " " * 70 + "a" * 300]
    ids, counts, lossless = Encoder(PIECES, 5, 0.2).encode_all(texts)
    assert lossless.all() and counts[texts.index(None)] == 0
    for name, value in (("LONGEST", 1), ("BLOCK_CHARS", 7)):
        monkeypatch.setattr(f"panora.llm.pieces.{name}", value)
        again = Encoder(PIECES, 5, 0.2).encode_all(texts)
        assert again[0].tolist() == ids.tolist() and again[1].tolist() == counts.tolist()


def test_rows(spark):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, "", "a▁b", TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as pieces")
    got = {r.doc_id: r for r in encode_pieces(docs, MODEL).collect()}
    assert all(r.lossless and r.n_pieces == len(r.pieces or []) for r in got.values())
    assert got[5].pieces is None and got[0].pieces == got[8].pieces
    assert encode_pieces(docs.limit(0), MODEL).collect() == []
