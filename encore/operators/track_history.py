"""Every name and popularity that a track has had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.merge import arrival_order


def track_values(rows: DataFrame) -> DataFrame:
    """The values that each landing batch left a track with, and their arrival."""
    last = F.max_by(F.struct("response_id", "item_pos", "track_name", "popularity"), arrival_order())
    return rows.where("track_id is not null").groupBy("track_id", "batch_id").agg(last.alias("last")).select("track_id", "batch_id", "last.*")


def track_history(values: DataFrame) -> DataFrame:
    """One row per version of a track: the batches from which and to which its
    name and popularity held.  The latest version has no end."""
    by_batch = Window.partitionBy("track_id").orderBy("batch_id")
    now = F.struct("track_name", "popularity")
    changes = (track_values(values).withColumn("before", F.lag(now).over(by_batch))
               .where(F.col("before").isNull() | ~now.eqNullSafe(F.col("before"))))
    return changes.select("track_id", F.col("batch_id").alias("from_batch"), F.lead("batch_id").over(by_batch).alias("to_batch"),
                          "track_name", "popularity")
