"""Cleans a corpus of documents for training and encodes what is left.

``STAGES`` lists the steps in order.  Each takes the documents that the step before kept and
returns the documents it keeps, with the same columns; the last adds the encoded pieces.
``run`` applies them to a folder's ``documents`` table and writes each step's result, so a lost
executor never repeats an earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.llm.decontamination import find_benchmark_items
from panora.llm.jobs import PIECES_FILE
from panora.llm.language import UNKNOWN, identify_language, learn_profiles
from panora.llm.pieces import encode_pieces
from panora.llm.simhash import near_duplicate_groups
from panora.llm.substrings import remove_repeated_passages
from panora.sources.storage import run_folder, write_table
from panora.sources.tables import load_table

#: Column that the stages add while they work.
KEY = "_document_key"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled documents teach; text without letters goes.

    Text that has nothing in common with any of these languages goes too.  If no document is
    labelled, all text with letters stays.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_language(docs, profiles)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") > 0)).select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """Adds ``KEY``, which tells documents apart even where ids are missing or shared by several texts.

    Keys sort by id, missing ids last.
    """
    parts = F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text_hash")
    return docs.withColumn(KEY, F.struct(*parts))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the smallest id, if any has one."""
    keyed = with_key(docs)
    groups = near_duplicate_groups(keyed, KEY)
    first = groups.where(F.col(KEY) == F.col("component_id")).select(KEY).distinct()
    return keyed.join(first, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; documents that nothing is cut from stay as they are."""
    cut = remove_repeated_passages(docs, keep_whole=True).where("n_removed = 0 or n_removed < n_words")
    chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", chars).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, exactly or nearly."""
    keyed = with_key(docs)
    found = find_benchmark_items(keyed, load_table(spark, tables_dir, "benchmark"), KEY)
    return keyed.join(found.select(KEY).distinct(), KEY, "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds each document's SentencePiece numbers; the model lies in the folder ``TOKENIZER_DIR``."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))


STAGES = [
    ("known language", known_language),
    ("one of each group of near copies", one_of_each_group),
    ("without repeated passages", without_repeated_passages),
    ("without benchmark items", without_benchmark_items),
    ("encoded", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of ``tables_dir``."""
    docs = load_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/stage={number}")
    return STAGES[-1][1](spark, docs, tables_dir)
