"""The operators over stored tables, with the parameters they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.llm.alignment import align_tokens, count_links
from panora.llm.decontamination import find_benchmark_items
from panora.llm.html_text import extract_main_text
from panora.llm.language import held_out, identify_language, learn_profiles
from panora.llm.licenses import scan_licenses
from panora.llm.phrases import collocations, frequent_phrases
from panora.llm.pieces import encode_pieces
from panora.llm.quality import learn_quality, score_quality
from panora.llm.sharding import assign_shards
from panora.llm.simhash import near_duplicate_groups
from panora.llm.sketches import edited_fingerprints
from panora.llm.substrings import remove_repeated_passages
from panora.sources.storage import run_folder
from panora.sources.tables import load_table

PIECES_FILE = "piece_bpe_32k.model"
BYTES_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "documents")


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or prints."""
    return scan_licenses(documents(spark, tables_dir).select("doc_id", "text")).drop("text")


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or nearly."""
    return find_benchmark_items(documents(spark, tables_dir), load_table(spark, tables_dir, "benchmark"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many words earlier documents already hold, and a digest of the rest."""
    kept = remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    out = held_out("doc_id", 3, 1)
    profiles = learn_profiles(docs.where(~out))
    return identify_language(docs.select("doc_id", "text", out.alias("held_out")), profiles).drop("text")


def piece_encoding_job(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece numbers, cut with dropout."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    return encode_pieces(documents(spark, tables_dir).select("doc_id", "text"), model_file).drop("text")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return near_duplicate_groups(documents(spark, tables_dir).select("doc_id", "text"))


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable fingerprints of every document, compared with an edited copy and a neighbour."""
    return edited_fingerprints(documents(spark, tables_dir).select("doc_id", "text"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    return assign_shards(documents(spark, tables_dir).select("doc_id", "text"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(load_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = learn_quality(docs, load_table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0)))
    return score_quality(docs.withColumn("held_out", held_out("doc_id", 5, 0)), model).drop("text")


def token_alignment_job(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Per document, how two tokenizers' tokens line up, and how usual their links are in the corpus."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in (BYTES_FILE, PIECES_FILE)]
    aligned = align_tokens(documents(spark, tables_dir).select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.select(
        "doc_id", "a_tokens", "b_tokens", F.size("a_tokens").cast("long").alias("n_a"),
        F.size("b_tokens").cast("long").alias("n_b"), "n_groups", digest.alias("groups_sha256"),
    )
    stored = f"{run_folder(spark, 'token_alignment')}/tokens"
    aligned.write.parquet(stored, compression="zstd")  # a third smaller than by default
    linked = count_links(spark.read.parquet(stored), *files)
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    found = collocations(*frequent_phrases(documents(spark, tables_dir).select("text", "lang")))
    return found.select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
