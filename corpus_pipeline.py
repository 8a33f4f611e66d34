"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a table
of the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm.contamination import MAX_COVERAGE, remove_benchmark_passages
from gridmart.llm.line_dedup import drop_shared_lines
from gridmart.llm.near_duplicates import near_duplicates
from gridmart.llm.packing import pack_documents
from gridmart.llm.quality import assess_quality
from gridmart.llm.texts import read_table, stored


def _edited(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` returns, with all columns of ``docs``.  Columns it
    doesn't need are kept out of its way, whatever their names; ``n_chars``
    follows the text."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = step(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(docs[c] for c in rest)).alias("rest")))
    columns = {c: F.col("rest").getField(c) for c in rest} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), columns["n_chars"])
    return rows.select(*(columns[c].alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return _edited(docs, lambda d: assess_quality(d).where("kept"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that ten or more of them share."""
    return _edited(docs, drop_shared_lines)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows without an id stay."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that mostly consist of them go."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _edited(docs, lambda d: remove_benchmark_passages(d, benchmark).where(
        F.col("n_hit") <= MAX_COVERAGE * F.col("n_words")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents in their training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", remove_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
