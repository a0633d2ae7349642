"""Helpers for jobs of several steps: written tables and checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import checkpoint_root, join_path

#: Most rows of a few numbers each that are sent to all executors (some 50 MB).
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a re-run.
    """
    spark = df.sparkSession
    path = join_path(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fixed(df: DataFrame) -> DataFrame:
    """Checkpoint a small table in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast if a written or checkpointed table has few rows.

    A larger table is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))
