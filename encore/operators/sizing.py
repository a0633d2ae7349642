"""Size checks that decide whether a side of a join may be broadcast.

Spark estimates a left join's output as the product of its inputs, so it
never broadcasts a small dimension that is itself a join of dimensions.  The
fact instead checks a bound it can prove: left joins on unique keys add no
rows, so the joined dimensions hold at most the rows of their first table and
at most the bytes of all of them together.  That bound is taken from the
tables' files and compared with the session's broadcast threshold; above it
the join stays a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Parquet pages expand when decoded into rows; bound the in-memory size of a
# broadcast by this multiple of the bytes on disk.
DECODE_EXPANSION = 4


def file_bytes(df: DataFrame, enough: int) -> int | None:
    """Bytes of the files a frame reads, or None if it reads from no file, as a
    checkpointed frame, whose size is unknown.  Counting ends once the sum
    exceeds ``enough``."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += int(path.getFileSystem(conf).getFileStatus(path).getLen())
        if total > enough:
            break
    return total


def broadcast_limit(spark: SparkSession) -> int:
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(text[: -len(suffix)]) * units[suffix]
    return int(text)


def broadcast_if_bounded(joined: DataFrame, *sources: DataFrame, limit: int | None = None) -> DataFrame:
    """``joined`` marked for broadcast when the files of ``sources`` bound its
    size under the limit (the session threshold by default); otherwise, or if
    a size is unknown, ``joined`` unchanged.  A negative threshold disables broadcasting."""
    spark = joined.sparkSession
    limit = broadcast_limit(spark) if limit is None else limit
    if limit < 0:
        return joined
    total = 0
    for src in sources:
        size = file_bytes(src, limit)
        if size is None:
            return joined
        total += size * DECODE_EXPANSION
    return F.broadcast(joined) if total <= limit else joined
