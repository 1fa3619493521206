"""Aligned tokens and their links against a plain byte-by-byte search."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from panora.llm import jobs
from panora.llm.alignment import align_tokens, byte_coder, count_links

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, jobs.BYTES_FILE), os.path.join(FOLDER, jobs.PIECES_FILE)]
BYTES = Tokenizer.from_file(FILES[0])
BYTES.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def spans(parts):
    at, out = 0, []
    for number, raw in parts:
        out.append((number, at, at + len(raw)))
        at += len(raw)
    return out, b"".join(raw for _, raw in parts)


def plain_tokens(text):
    """Both tokenizers' (number, start, end), from each library's own account of its tokens."""
    coder = byte_coder(open(FILES[0], "rb").read())
    a, whole_a = spans([(i, coder.raw[i]) for i in BYTES.encode(f" {text}", add_special_tokens=False).ids])
    names = [(i, PIECES.id_to_piece(i)) for i in PIECES.encode(text)]
    b, whole_b = spans([(i, bytes([int(p[3:-1], 16)]) if PIECES.is_byte(i) else p.replace("▁", " ").encode()) for i, p in names])
    return (a, b) if text and whole_a == whole_b == f" {text}".encode() else ([], [])


def plain_groups(a, b):
    cuts, out, start = sorted({e for *_, e in a} & {e for *_, e in b}), [], 0
    for cut in cuts:
        out.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < cut) for side in (a, b)))
        start = cut
    return out


def plain_rows(texts):
    both = [plain_tokens(t or "") for t in texts]
    links = [[(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] for a, b in both]
    count = Counter(link for one in links for link in one)
    top = {j: max(n for (_, k), n in count.items() if k == j) for _, j in count}
    for (a, b), own in zip(both, links):
        groups = plain_groups(a, b)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield len(a), len(b), len(groups), len(own), sum(count[x] == top[x[1]] for x in own), sum(count[x] for x in own), digest


def test_equals_a_plain_search(spark, tmp_path):
    texts = ["Hello, internationalisation of 日本語 tokens!", "naïve\n\n  café ▁ x", None, "", " ", "🙂🙂 don't", "▁", "<|endoftext|> </s>"]
    texts += ["the same text"] * 3 + ["the other text \x00 \x7f ﬁ Ⅷ", "a" * 500]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_links string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in jobs.token_alignment_job(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == list(plain_rows(texts))


def test_long_texts_and_long_spaces(spark):
    texts = ["word " * 200_000, " " * 300_000 + "x", "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for row in align_tokens(docs, *FILES).collect():
        assert row.a_tokens == BYTES.encode(f" {texts[row.id]}", add_special_tokens=False).ids
        assert row.groups.count(";") + 1 == row.n_groups


def test_no_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, groups int, part int, place string")
    linked = count_links(align_tokens(docs, *FILES), *FILES)
    assert linked.columns == ["doc_id", "text", "part", "place", "groups", "n_groups", "n_links", "n_best", "count_sum"]
    assert linked.count() == 0
