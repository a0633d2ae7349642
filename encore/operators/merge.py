"""Key-based merges of a batch into a stored table.

Two conflict rules cover the four tables:

* insert if absent (artists, albums, plays): unseen keys are added with the
  values of their first arrival; stored rows never change;
* column upsert (tracks): unseen keys are added, and for every key in the
  batch the update columns take the values of the last arrival, even NULL,
  while the other columns keep the stored (or first-arrived) values.

Arrival order is ``(batch_id, response_id, item_pos)``.  First and last
arrival per key are ``min_by`` / ``max_by`` aggregates, which Spark combines
map-side, so a key that holds a large share of the rows (one hot track) is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL_COLUMNS = ("batch_id", "response_id", "item_pos")


def arrival_order() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS])


def _non_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return rows.filter(cond)


def arrivals(rows: DataFrame, keys: Sequence[str], first_cols: Sequence[str] = (),
             last_cols: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL key with the first-arrival values of ``first_cols``,
    the last-arrival values of ``last_cols`` and the first arrival itself."""
    order = arrival_order()
    aggs = [F.min(order).alias("first_arrival")]
    if first_cols:
        aggs.append(F.min_by(F.struct(*first_cols), order).alias("_first"))
    if last_cols:
        aggs.append(F.max_by(F.struct(*last_cols), order).alias("_last"))
    grouped = _non_null_keys(rows, keys).groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_first.{c}").alias(c) for c in first_cols]
    cols += [F.col(f"_last.{c}").alias(c) for c in last_cols]
    cols.append(F.col("first_arrival"))
    return grouped.select(*cols)


def new_keys(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL keys of the batch that the stored table lacks."""
    batch_keys = _non_null_keys(rows.select(*keys), keys).distinct()
    return batch_keys.join(stored.select(*keys), list(keys), "left_anti")


def insert_if_absent(rows: DataFrame, stored: DataFrame, keys: Sequence[str],
                     cols: Sequence[str]) -> DataFrame:
    """Rows to append: each unseen key once, with its first arrival's values.

    The table after the merge is ``stored`` plus these rows.  Applying the same
    batch again yields no row.
    """
    first = arrivals(rows, keys, first_cols=cols)
    return (first.join(stored.select(*keys), list(keys), "left_anti")
            .select(*keys, *cols, "first_arrival"))


def upsert_columns(rows: DataFrame, stored: DataFrame, keys: Sequence[str],
                   update_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The whole table after the merge, with a ``label`` per key:
    ``inserted`` (batch only), ``updated`` (both, even if nothing changed)
    or ``untouched`` (stored only).

    An incoming NULL in an update column overwrites, so presence flags decide,
    not ``coalesce``.
    """
    keep_cols = [c for c in columns if c not in keys and c not in update_cols]
    batch = (arrivals(rows, keys, first_cols=keep_cols, last_cols=update_cols)
             .drop("first_arrival")
             .withColumn("_in_batch", F.lit(True)))
    old = stored.select(*columns).withColumn("_stored", F.lit(True))
    b = batch.alias("b")
    s = old.alias("s")
    cond = None
    for k in keys:
        c = F.col(f"s.{k}") == F.col(f"b.{k}")
        cond = c if cond is None else cond & c
    joined = s.join(b, cond, "full_outer")
    in_batch = F.coalesce(F.col("b._in_batch"), F.lit(False))
    is_stored = F.coalesce(F.col("s._stored"), F.lit(False))
    out = []
    for c in columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"s.{c}"), F.col(f"b.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(is_stored, F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    out.append(match_label(is_stored, in_batch).alias("label"))
    return joined.select(*out)


def match_label(is_stored: Column, in_batch: Column) -> Column:
    return (F.when(is_stored & in_batch, F.lit("updated"))
            .when(in_batch, F.lit("inserted"))
            .otherwise(F.lit("untouched")))


def match_keys(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key in the stored table or the batch, with presence flags and the
    label the column upsert gives it."""
    batch_keys = _non_null_keys(rows.select(*keys), keys).distinct().withColumn("in_batch", F.lit(True))
    stored_keys = stored.select(*keys).distinct().withColumn("stored", F.lit(True))
    joined = stored_keys.join(batch_keys, list(keys), "full_outer")
    is_stored = F.coalesce(F.col("stored"), F.lit(False))
    in_batch = F.coalesce(F.col("in_batch"), F.lit(False))
    return joined.select(*keys, is_stored.alias("stored"), in_batch.alias("in_batch"),
                         match_label(is_stored, in_batch).alias("label"))
