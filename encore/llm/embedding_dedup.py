"""Near-duplicate vectors by random-hyperplane hashing.

Vectors are compared within their label.  The signs of random projections give
each vector a bucket in several tables; vectors that share a bucket are
compared by their exact cosine.  Bits and tables follow from the number of
vectors, so that buckets keep their size and the stated share of all links is
found.  Equal vectors are one vector with a count, and large buckets are cut
into blocks that are compared block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.shared import written

BUCKET_VECTORS = 128    # vectors per bucket aimed at
BLOCK_VECTORS = 1024    # most vectors compared at once, for each side
SEED = 20250601


def _usable(vector: Column) -> Column:
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def table_shape(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables for the least similar links."""
    same = 1 - math.acos(cosine) / math.pi
    bits = min(30, max(1, round(math.log2(max(vectors, 2) / BUCKET_VECTORS))))
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same ** bits))


def _unit(rows: pd.DataFrame) -> np.ndarray:
    vectors = np.stack([np.asarray(x, np.float64) for x in rows["vector"]])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.99) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``cosine``.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` and ``label``.  Returns
    one row per row: ``vec_id``, ``n_links`` (vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (it is that
    one).  A NULL label and vectors that are NULL, zero or hold NULL or
    non-finite components link with nothing; vectors of different lengths
    never link.  At least ``recall`` of the least similar links is expected to
    be found, more of closer ones, and no pair below ``cosine`` is linked.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    usable = rows.where(_usable(F.col("vector")) & F.col("label").isNotNull())
    distinct = written(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                       "vectors")
    bits, tables = table_shape(distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0, cosine, recall)

    def hash_all(parts):
        for part in parts:
            part["size"] = part["vector"].map(len)
            for size, same in part.groupby("size"):
                planes = np.random.default_rng([SEED, size]).standard_normal((size, tables * bits))
                signs = (_unit(same) @ planes > 0).reshape(len(same), tables, bits)
                codes = signs @ (1 << np.arange(bits))
                yield pd.concat([same.assign(table=t, bucket=codes[:, t], codes=list(codes)) for t in range(tables)])[names]

    schema = "id long, label int, copies long, vector array<float>, size int, table int, bucket long, codes array<long>"
    schema = schema.replace("label int", f"label {dict(distinct.dtypes)['label']}").replace(
        "array<float>", dict(distinct.dtypes)["vector"])
    names = [x.rsplit(" ", 1)[0] for x in schema.split(", ")]
    bucket = ["label", "size", "table", "bucket"]
    hashed = distinct.mapInPandas(hash_all, schema)
    crowds = (hashed.select(bucket).groupBy(bucket).count().where("count > 1")
              .withColumn("blocks", F.ceil(F.col("count") / BLOCK_VECTORS)).drop("count"))
    blocks = (hashed.join(crowds, bucket).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        table, low, high = (int(block[x].iloc[0]) for x in ("table", "low", "high"))
        left, right = np.flatnonzero(block["own"] == low), np.flatnonzero(block["own"] == high)
        unit = _unit(block)
        near = unit[left] @ unit[right].T >= cosine
        a, b = np.nonzero(np.triu(near, 1) if low == high else near)
        a, b = left[a], right[b]
        codes = np.stack(block["codes"])[:, :table]
        new = ~(codes[a] == codes[b]).any(axis=1)  # else counted in an earlier table
        a, b = a[new], b[new]
        ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        group, before = ids.copy(), None
        while before is None or (group != before).any():
            before = group.copy()
            np.minimum.at(group, a, before[b])
            np.minimum.at(group, b, before[a])
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found].astype(np.int64), "low": group[found]})

    found = written(blocks.groupBy(*bucket, "low", "high").applyInPandas(compare, "id long, links long, low long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    result = usable.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = (rows.where(~(_usable(F.col("vector")) & F.col("label").isNotNull()))
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return result.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
