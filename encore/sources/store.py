"""A folder of parquet tables: the ingest job's stored state.

``plays`` is append-only and partitioned by the UTC date of ``played_at`` so
that key lookups read only recent partitions.  ``artists`` and ``albums`` are
append-only parquet folders.  ``tracks`` changes in place: it lies in hash buckets,
and only those that a batch touches are replaced, through a staged copy that is
kept until the overwrite has succeeded.

There is no transaction across tables: one writer is assumed, and the ingest
job orders its writes so that a rerun after a failure converges (plays, the
only input of the cursor, are written last).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions.clock import utc_date
from encore.operators.new_songs import first_heard
from encore.operators.track_history import track_values
from encore.session import join_path

PLAY_PARTITION = "play_date"
TRACK_PARTITION = "bucket"
TRACK_BUCKETS = 16


def _utc_day(instant: dt.datetime) -> dt.date:
    return (instant.astimezone(dt.timezone.utc) if instant.tzinfo else instant).date()


def track_bucket() -> Column:
    """The bucket of the tracks table that holds a ``track_id``."""
    return F.pmod(F.xxhash64("track_id"), F.lit(TRACK_BUCKETS)).cast("int")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """``(name, modification time)`` of the sub-folders of ``path``."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _hadoop_path(spark, path)
    return [(st.getPath().getName(), int(st.getModificationTime()))
            for st in fs.listStatus(hpath) if st.isDirectory()]


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds anything but markers and unfinished output."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _hadoop_path(spark, path)
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging copies only)."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def read_tables(spark: SparkSession, tables_dir: str,
                names=("plays", "tracks", "albums", "artists")) -> dict[str, DataFrame]:
    """Read stored tables from ``tables_dir/<name>.parquet`` with their schemas."""
    out = {}
    for name in names:
        schema = schemas.TABLE_SCHEMAS[name]
        out[name] = (spark.read.schema(schema)
                     .parquet(join_path(tables_dir, f"{name}.parquet"))
                     .select(*schema.fieldNames()))
    return out


class TableStore:
    """Stored artists, albums, tracks and plays, plus audit and reject tables
    and ``latest_plays``.

    ``latest_plays`` holds the latest play that each run stored for a listener, so
    that cursors are found without reading plays.  It keeps the landing batch,
    and a batch only looks at rows of earlier ones: all its deliveries, and a
    run that is repeated, see the same cursors.  Every writer of plays appends
    to it after its plays.
    """

    AUDIT_SCHEMAS = {
        "load_audit": schemas.LOAD_AUDIT,
        "refresh_audit": schemas.REFRESH_AUDIT,
        "rejects": T.StructType(schemas.REJECTS.fields + [T.StructField("batch_id", T.LongType())]),
        "loaded_responses": T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("response_id", T.LongType())]),
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----------------------------------------------------------------- paths
    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def schema(self, name: str) -> T.StructType:
        if name in schemas.TABLE_SCHEMAS:
            return schemas.TABLE_SCHEMAS[name]
        if name == "latest_plays":
            return schemas.LATEST_PLAYS
        if name == "first_heard":
            return schemas.FIRST_HEARD
        if name == "track_values":
            return schemas.TRACK_VALUES
        return self.AUDIT_SCHEMAS[name]

    def exists(self, name: str) -> bool:
        """Whether the table holds data, or was written as an empty one.

        Success markers alone don't decide: writers can be set to leave none.
        """
        return (holds_data(self.spark, self.path(name))
                or path_exists(self.spark, join_path(self.path(name), "_SUCCESS")))

    # ----------------------------------------------------------------- reads
    def read(self, name: str) -> DataFrame:
        """The table as stored; an empty frame when it was never written."""
        schema = self.schema(name)
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        if name == "plays":
            return self.plays_since_day().select(*schema.fieldNames())
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def read_track_buckets(self, buckets: list[int]) -> DataFrame:
        """Stored tracks of some buckets; no other files are read."""
        disk = T.StructType(schemas.TRACKS.fields + [T.StructField(TRACK_PARTITION, T.IntegerType())])
        if not self.exists("tracks"):
            return self.read("tracks")
        return (self.spark.read.schema(disk).parquet(self.path("tracks"))
                .filter(F.col(TRACK_PARTITION).isin(buckets)).select(*schemas.TRACKS.fieldNames()))

    def read_plays_since(self, since: dt.datetime) -> DataFrame:
        """Stored plays at or after an instant.  Only the date partitions from
        that day on are listed and read; ``played_at`` is also pushed to the
        parquet reader for row-group skipping."""
        return (self.plays_since_day(_utc_day(since)).filter(F.col("played_at") >= F.lit(since))
                .select(*schemas.PLAYS.fieldNames()))

    def plays_since_day(self, first: dt.date | None = None) -> DataFrame:
        """Plays with their partition column, from a UTC day on.  Listing the
        top-level folders is one call; only the chosen folders' files are listed."""
        disk = T.StructType(schemas.PLAYS.fields + [T.StructField(PLAY_PARTITION, T.DateType())])
        if first is None:
            return self.spark.read.schema(disk).parquet(self.path("plays"))
        chosen = [join_path(self.path("plays"), name) for name, _ in list_folders(self.spark, self.path("plays"))
                  if name.startswith(PLAY_PARTITION + "=") and name.split("=")[1] >= first.isoformat()]
        if not chosen:
            return self.spark.createDataFrame([], disk)
        return self.spark.read.schema(disk).option("basePath", self.path("plays")).parquet(*chosen)

    # ---------------------------------------------------------------- writes
    def create_missing(self, names=("artists", "albums", "tracks", "plays")) -> None:
        """Create empty tables for the names that do not exist yet."""
        for name in names:
            if not self.exists(name):
                self._write(name, self.spark.createDataFrame([], self.schema(name)), "overwrite")

    def append(self, name: str, df: DataFrame) -> None:
        self._write(name, df.select(*self.schema(name).fieldNames()), "append")

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table whose new content is computed from its old content.

        Of ``tracks``, only the buckets that ``df`` has rows of are replaced.

        Spark cannot overwrite a folder it is reading in the same plan, so the
        new version is written to a staging folder first, then copied over the
        table.  The staged copy is removed only after that overwrite succeeded;
        until then a marker beside it tells that it is complete and still due.
        """
        stage = join_path(self.root, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")
        df.select(*self.schema(name).fieldNames()).write.parquet(stage)
        fs, due = _hadoop_path(self.spark, stage + ".due")
        fs.create(due, True).close()
        self._write(name, self.spark.read.schema(self.schema(name)).parquet(stage), "overwrite")
        fs.delete(due, False)
        delete_own_path(self.spark, stage)

    def recover_replace(self, name: str) -> bool:
        """Finish the replaces of a table that stopped during their overwrite.

        The staged copies are left in place for the operator to remove; a second
        marker tells that they are no longer due.  Returns whether any was.
        """
        root = join_path(self.root, "_staging")
        if not path_exists(self.spark, root):
            return False
        fs, hpath = _hadoop_path(self.spark, root)
        files = {st.getPath().getName(): int(st.getModificationTime()) for st in fs.listStatus(hpath)}
        due = [x[:-len(".due")] for x in sorted(files, key=files.get) if x.startswith(name + "-") and x.endswith(".due")]
        due = [x for x in due if x + ".done" not in files]
        for stage in due:
            self._write(name, self.spark.read.schema(self.schema(name)).parquet(join_path(root, stage)), "overwrite")
            _, done = _hadoop_path(self.spark, join_path(root, stage + ".done"))
            fs.create(done, True).close()
        return bool(due)

    def _write(self, name: str, df: DataFrame, mode: str, buckets: str = "dynamic") -> None:
        if name == "plays":
            df = df.withColumn(PLAY_PARTITION, utc_date("played_at"))
            if mode == "overwrite":
                # A full rewrite spans every date: range-partition by date so
                # each task writes a contiguous run of dates, not every date.
                df = df.repartitionByRange(PLAY_PARTITION, "listener_id")
            df.write.mode(mode).partitionBy(PLAY_PARTITION).parquet(self.path(name))
        elif name == "tracks":
            (df.withColumn(TRACK_PARTITION, track_bucket()).repartition(TRACK_PARTITION)
             .write.mode(mode).option("partitionOverwriteMode", buckets).partitionBy(TRACK_PARTITION).parquet(self.path(name)))
        else:
            df.write.mode(mode).parquet(self.path(name))

    # ---------------------------------------------------------- latest plays
    def ensure_latest_plays(self) -> None:
        """Build ``latest_plays`` from stored plays when the store has none:
        one scan of the plays, once per store."""
        if not self.exists("latest_plays"):
            self.rebuild_latest_plays()

    def rebuild_latest_plays(self) -> None:
        """Write one row per listener in plays, older than any landing batch."""
        latest = self.read("plays").groupBy("listener_id").agg(F.max("played_at").alias("last_played_at"))
        self._write("latest_plays", latest.withColumn("batch_id", F.lit(None).cast("long"))
                    .select(*schemas.LATEST_PLAYS.fieldNames()), "overwrite")

    def latest_plays(self, listeners: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """``last_played_at`` of the given or all listeners as of the landing batches
        ``before`` one, or as of now; listeners without a play have no row."""
        rows = self.read("latest_plays")
        if before is not None:
            rows = rows.filter(F.col("batch_id").isNull() | (F.col("batch_id") < int(before)))
        if listeners is not None:
            rows = rows.join(listeners.select("listener_id").distinct(), "listener_id", "left_semi")
        return rows.groupBy("listener_id").agg(F.max("last_played_at").alias("last_played_at"))

    def note_latest_plays(self, plays: DataFrame) -> None:
        """Append the latest play per listener and landing batch of a run."""
        self.append("latest_plays", plays.groupBy("listener_id", "batch_id").agg(F.max("played_at").alias("last_played_at")))

    def ensure_first_heard(self) -> None:
        """Build ``first_heard`` from stored plays.  From then on loads keep it up to date."""
        if not self.exists("first_heard"):
            self._write("first_heard", first_heard(self.read("plays")), "overwrite")

    def note_first_heard(self, plays: DataFrame) -> None:
        """Append what a run's plays may add to ``first_heard``, if the store keeps it."""
        if self.exists("first_heard"):
            self.append("first_heard", first_heard(plays))

    def ensure_track_values(self) -> None:
        """Start ``track_values`` with the stored tracks, as of batch 0.  From then on loads keep it up to date."""
        if not self.exists("track_values"):
            rows = self.read("tracks").select("track_id", F.lit(0).cast("long").alias("batch_id"), F.lit(None).cast("long").alias("response_id"),
                                              F.lit(None).cast("int").alias("item_pos"), "track_name", "popularity")
            self._write("track_values", rows, "overwrite")

    def note_track_values(self, kept: DataFrame) -> None:
        """Append the names and popularities that a run's rows bring, if the store keeps them."""
        if self.exists("track_values"):
            self.append("track_values", track_values(kept))

    def compact_latest_plays(self, before: int) -> None:
        """Merge the rows of landing batches ``before`` one into a row per listener.

        Deliveries of those batches that land later get newer cursors than the
        first ones had, so keep as many batches apart as deliveries may be late.
        """
        recent = F.when(F.col("batch_id") >= int(before), F.col("batch_id")).alias("batch_id")
        self.replace("latest_plays", self.read("latest_plays").groupBy("listener_id", recent)
                     .agg(F.max("last_played_at").alias("last_played_at")))

    # ------------------------------------------------------ progress of runs
    @staticmethod
    def run_name(batch_id: int, delivery: str | None = None) -> str:
        return f"batch-{int(batch_id)}" + (f"-{delivery}" if delivery else "")

    def _finished_path(self, batch_id: int, delivery: str | None) -> str:
        return join_path(self.root, "_finished", self.run_name(batch_id, delivery))

    def finished_batches(self) -> list[int]:
        """Landing batches of which at least one delivery was loaded."""
        folder = join_path(self.root, "_finished")
        if not path_exists(self.spark, folder):
            return []
        fs, hpath = _hadoop_path(self.spark, folder)
        return sorted({int(st.getPath().getName().split("-")[1]) for st in fs.listStatus(hpath)})

    def mark_loaded(self, responses: DataFrame, batches: list[int]) -> None:
        """Record which responses of landing batches were loaded.  A row without
        a response tells that the batch has such a record, even if it was empty.
        Responses that landed twice may have two rows."""
        seen = self.spark.createDataFrame([(int(b), None) for b in batches], self.schema("loaded_responses"))
        self.append("loaded_responses", responses.select("batch_id", "response_id").unionByName(seen))

    def not_loaded(self, responses: DataFrame) -> DataFrame:
        """The responses that no finished run has loaded.

        Finished batches without a record of their responses (of a store
        written before there was one) count as loaded whole.
        """
        done = self.finished_batches()
        if not done:
            return responses
        loaded = self.read("loaded_responses")
        whole = set(done) - {r.batch_id for r in loaded.select("batch_id").distinct().collect()}
        if whole:
            responses = responses.filter(~F.col("batch_id").isin(sorted(whole)))
        return responses.join(loaded, ["batch_id", "response_id"], "left_anti").select(*responses.columns)

    def mark_finished(self, batch_id: int, delivery: str | None = None) -> None:
        """Record that a batch's run ended successfully.

        A batch can land in several deliveries, each with a run of its own.
        """
        fs, hpath = _hadoop_path(self.spark, self._finished_path(batch_id, delivery))
        fs.create(hpath, True).close()

    def is_finished(self, batch_id: int, delivery: str | None = None) -> bool:
        """Whether a delivery was loaded or, if none is named, any of the batch."""
        if delivery is None:
            return int(batch_id) in self.finished_batches()
        return path_exists(self.spark, self._finished_path(batch_id, delivery))

    def seed_from(self, tables_dir: str, names=("artists", "albums", "tracks", "plays")) -> None:
        """Initialise the store from a snapshot folder of ``<name>.parquet`` tables."""
        snap = read_tables(self.spark, tables_dir, names)
        for name in names:
            self._write(name, snap[name], "overwrite", buckets="static")
        if "plays" in names:
            self.rebuild_latest_plays()
