"""Landed recently-played responses.

A response holds up to about fifty nested items, newest first.  Responses are
read with an explicit schema (parquet or JSON lines), and ``landed_items``
turns them into one row per item with its position, which together with
``batch_id`` and ``response_id`` fixes arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of landed responses with the fixed response schema."""
    reader = spark.read.schema(schemas.RESPONSES)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path).select(*schemas.RESPONSES.fieldNames())


def read_responses_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder.  A micro-batch holds all files that
    have landed since the last one, however many a landing batch has."""
    reader = spark.readStream.schema(schemas.RESPONSES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One copy of each response: rows with the same response_id are copies."""
    return responses.dropDuplicates(["response_id"])


def landed_items(responses: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its 0-based ``item_pos``.

    A response with empty or NULL ``items`` yields no row.
    """
    return responses.select(
        "response_id", "batch_id", "listener_id", "fetched_at",
        F.posexplode("items").alias("item_pos", "item"),
    ).withColumn("item_pos", F.col("item_pos").cast("int"))
