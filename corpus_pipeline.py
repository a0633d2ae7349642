"""A pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before
it kept.  Its result is written as Parquet and read again for the next stage.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.document_join import drop_similar_documents
from encore.llm.line_dedup import drop_repeated_lines
from encore.llm.packing import pack_documents
from encore.llm.quality import keep_good_documents
from encore.llm.repeats import drop_repeated_passages, whole_characters
from encore.llm.shared import table, written

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Most rows that go to a Python worker at once.  Spark's own 10,000 are sized for
#: short rows: as whole texts they take some 30 MB, of which the executor and its
#: workers hold several copies each.
TEXT_ROWS = 200
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _short_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a stage and the write of its result move texts in batches of ``TEXT_ROWS``.

    The setting stays in the session, as results are computed after the stage
    returned them.  A lower one is kept.
    """
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXT_ROWS:
            spark.conf.set(BATCH_ROWS, TEXT_ROWS)
        return stage(spark, docs, sf_dir)
    return run_stage


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the character count of the new text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


@_short_batches
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return keep_good_documents(docs)


@_short_batches
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line, and documents of which nothing is left."""
    return _with_text(docs, drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))


@_short_batches
def similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_similar_documents(docs)


@_short_batches
def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that occur earlier."""
    text = F.pandas_udf(whole_characters, "string")
    return _with_text(docs, drop_repeated_passages(docs).withColumn("text", text("kept")))


@_short_batches
def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("n-gram Jaccard join", similar_documents),
          ("suffix-array dedup", repeated_passages), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, before = table(spark, sf_dir, "documents"), spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
