"""The ingest job: apply landed responses to artists, albums, tracks, plays.

One run takes a landed batch, flattens its items (quarantining bad ones),
keeps the plays strictly newer than each listener's cursor, and merges
artists and albums (insert if absent), tracks (column upsert) and finally
plays (insert if absent).  Cursors come from the latest plays that earlier
landing batches left, never from the batch's own.  So a run that stops anywhere
is simply run again, and a batch that lands in several deliveries loads as if
it had come in one.

Two ways to apply batches:

``run_ingest``
    one run per landing batch, with writes and audit rows; used by the stream
    (one micro-batch per landing) and by scheduled daily loads.

``replay_ingest``
    a whole backlog of batches as one set-based job.  A listener's stored
    maximum after batch ``b`` is the running maximum of its batch maxima
    (``M_b = max(M_{b-1}, max items_b)``, because any item above ``M_{b-1}``
    is also above the cursor ``M_{b-1} - buffer``), so every batch's cursor
    comes from one window over a small (listener, batch) aggregate, and the
    merges reduce to first and last arrivals over the whole backlog.  The
    result equals running the batches one by one, in one pass over the data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from encore.operators.cursor import (
    BUFFER_MINUTES,
    FALLBACK_HOURS,
    flag_after_latest_play,
    latest_stored_play,
)
from encore.operators.flatten import flat_from_fields, item_fields, rejects_from_fields
from encore.operators.merge import insert_if_absent, upsert_columns
from encore.operators.normalize import ALBUM_COLUMNS, TRACK_COLUMNS
from encore.plans.audit import (
    FAILURE,
    SKIP,
    START,
    SUCCESS,
    append_audit,
    append_audit_frame,
    message_for,
)
from encore.session import all_together, checkpoint_root, run_together
from encore.sources.landed import landed_items
from encore.sources.store import TRACK_BUCKETS, TableStore, track_bucket

ARTIST_KEYS, ARTIST_VALUES = ["artist_id"], ["artist_name"]
ALBUM_KEYS, ALBUM_VALUES = ["album_id"], [c for c in ALBUM_COLUMNS if c != "album_id"]
TRACK_KEYS, TRACK_UPDATES = ["track_id"], ["track_name", "popularity"]
PLAY_KEYS, PLAY_VALUES = ["listener_id", "played_at"], ["track_id"]
DAY_MS = 86_400_000


def batch_now(landing_epoch: dt.datetime, batch_id: int) -> dt.datetime:
    """The clock of a batch's run: ``landing_epoch`` plus ``batch_id`` days."""
    return landing_epoch + dt.timedelta(days=int(batch_id))


# ------------------------------------------------------------ one run
@dataclass
class RunResult:
    batch_id: int | None
    audit: list[tuple] = field(default_factory=list)
    plays_inserted: int = 0
    skipped: bool = False


def _observed_count(df: DataFrame, metric) -> tuple[DataFrame, Observation]:
    obs = Observation(f"count-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, metric.alias("n")), obs


MERGE_SPECS = {
    "artists": (ARTIST_KEYS, ARTIST_VALUES),
    "albums": (ALBUM_KEYS, ALBUM_VALUES),
    "tracks": (TRACK_KEYS, [c for c in TRACK_COLUMNS if c not in TRACK_KEYS]),
    "plays": (PLAY_KEYS, PLAY_VALUES),
}


def merge_new_rows(store: TableStore, name: str, kept: DataFrame,
                   stored: DataFrame | None = None) -> int:
    """Append the batch's unseen keys of ``name`` with their first-arrival values; returns the rows inserted, counted
    from the write itself."""
    keys, values = MERGE_SPECS[name]
    stored = store.read(name) if stored is None else stored
    new, obs = _observed_count(insert_if_absent(kept, stored, keys, values), F.count(F.lit(1)))
    store.append(name, new)
    return int(obs.get["n"])


def _touched_buckets(kept: Column) -> Column:
    """Which buckets of the tracks table the kept rows touch, as the bits of a number."""
    return F.bit_or(F.when(kept, F.call_function("shiftleft", F.lit(1).cast("long"), track_bucket())))


def merge_tracks(store: TableStore, kept: DataFrame, touched: int | None = None) -> int:
    """Upsert the batch's tracks into the buckets that they lie in; returns the
    rows inserted plus matched."""
    touched = kept.agg(_touched_buckets(F.lit(True))).first()[0] if touched is None else touched
    stored = store.read_track_buckets([i for i in range(TRACK_BUCKETS) if (touched or 0) >> i & 1])
    merged = upsert_columns(kept, stored, TRACK_KEYS, TRACK_UPDATES, TRACK_COLUMNS)
    merged, obs = _observed_count(merged, F.count_if(F.col("label") != "untouched"))
    store.replace("tracks", merged)
    return int(obs.get["n"])


def fix_rows(flagged: DataFrame) -> tuple[dict, DataFrame]:
    """Fix the kept and the rejected items of a run in the shared folder, with
    what decides which tables are written, observed on the way."""
    found = Observation(f"items-{uuid.uuid4().hex[:8]}")
    kept = F.col("kept") & F.col("reject_reason").isNull()
    wanted = flagged.withColumn("kept", kept).observe(
        found, F.count(F.lit(1)).alias("items"), F.count("reject_reason").alias("rejects"), F.count_if("kept").alias("rows"),
        F.count_if(F.col("kept") & F.col("artist_id").isNotNull()).alias("artists"),
        F.count_if(F.col("kept") & F.col("album_id").isNotNull()).alias("albums"),
        F.min(F.when(F.col("kept"), F.col("played_at"))).alias("since"),
        _touched_buckets(F.col("kept")).alias("buckets"))
    fixed = wanted.filter(F.col("kept") | F.col("reject_reason").isNotNull()).drop("kept").checkpoint(eager=True)
    return found.get, fixed


def quarantine(store: TableStore, rejects: DataFrame, batch_id: int | None) -> None:
    """Append rejected items to the quarantine table, each item once, however
    often its response landed or its batch was rerun."""
    keys = ["response_id", "item_pos"]
    once = rejects.dropDuplicates(keys).join(store.read("rejects").select(*keys), keys, "left_anti")
    store.append("rejects", once.withColumn("batch_id", F.lit(batch_id).cast("long")))


def run_ingest(store: TableStore, responses: DataFrame, now: dt.datetime,
               batch_id: int | None = None, *,
               buffer_minutes: int = BUFFER_MINUTES, fallback_hours: int = FALLBACK_HOURS,
               before_plays: Callable[[int | None], None] | None = None,
               skip_finished: bool = True, delivery: str | None = None) -> RunResult:
    """Apply one landed batch to the store and append its audit rows.

    ``delivery`` names the part of the batch that ``responses`` holds, where a
    batch lands in parts; each part is loaded once.

    A delivery whose run already finished is skipped, so a redelivered
    micro-batch changes nothing.  Without a ``delivery`` name, the responses of
    the batch that were loaded are left out.  ``before_plays`` is called after the
    dimension writes and before the plays write.

    Artists, albums, tracks and rejected items are written at the same time, and
    plays once all of them are stored.  If a write fails, the others still end
    and have their audit rows.

    Stored plays are read only for key lookups, from the day of the earliest
    kept play on.
    """
    checkpoint_root(store.spark)
    finished = batch_id is not None and store.is_finished(batch_id, delivery)
    if skip_finished and finished:
        parts = []
        if delivery is None:
            responses = store.not_loaded(responses.withColumn("batch_id", F.lit(batch_id).cast("long")))
            parts = _contents(responses)
        if not parts:
            return RunResult(batch_id, skipped=True)
        delivery = "rest-" + _digest(parts)
    store.recover_replace("tracks")
    store.create_missing()
    store.ensure_latest_plays()
    seq = itertools.count()
    started = [(batch_id, next(seq), "ALL", START, 0, "Load started.")]
    result = RunResult(batch_id)
    rows: list[tuple] = []

    def record(table, status, count):
        rows.append((batch_id, next(seq), table, status, int(count), message_for(table, status, count)))
        result.audit.append((table, status, int(count)))

    def end() -> RunResult:
        all_together(store.spark, lambda: append_audit(store, rows), lambda: _note_loaded(store, batch_id, responses))
        if batch_id is not None:
            store.mark_finished(batch_id, delivery)
        return result

    failed = []
    try:
        fields = item_fields(landed_items(responses))
        flagged = flag_after_latest_play(fields, store.latest_plays(before=batch_id), now, buffer_minutes, fallback_hours)
        _, (st, fixed) = all_together(store.spark, lambda: append_audit(store, started), lambda: fix_rows(flagged))
        if st["items"] == 0:
            record("ALL", SUCCESS, 0)
            return end()
        kept = flat_from_fields(fixed)

        merges = {}
        if st["artists"]:
            merges["artists"] = lambda: merge_new_rows(store, "artists", kept)
        if st["albums"]:
            merges["albums"] = lambda: merge_new_rows(store, "albums", kept)
        if st["rows"]:
            merges["tracks"] = lambda: merge_tracks(store, kept, st["buckets"])
        if st["rejects"]:
            merges["rejects"] = lambda: quarantine(store, rejects_from_fields(fixed), batch_id)
        merged = run_together(store.spark, merges)
        for name in ("artists", "albums", "tracks"):
            count, error = merged.get(name, (0, None))
            if error is not None:
                failed.append(name)
            else:
                record(name, SUCCESS if name in merged else SKIP, count)
        for _, error in merged.values():
            if error is not None:
                raise error

        failed = ["plays"]
        if before_plays is not None:
            before_plays(batch_id)
        if st["rows"] == 0:
            record("plays", SKIP, 0)
        else:
            result.plays_inserted = merge_new_rows(store, "plays", kept,
                                                   store.read_plays_since(st["since"]))
            loaded = kept.withColumn("batch_id", F.lit(batch_id).cast("long"))
            all_together(store.spark, lambda: store.note_first_heard(kept), lambda: store.note_track_values(loaded),
                         lambda: store.note_latest_plays(loaded))
            record("plays", SUCCESS, result.plays_inserted)
        failed = []
        record("ALL", SUCCESS, result.plays_inserted)
    except Exception:
        for name in [*failed, "ALL"]:
            record(name, FAILURE, 0)
        append_audit(store, rows)
        raise
    return end()


def _contents(responses: DataFrame) -> list[tuple]:
    """One short row per landing batch that tells which responses it holds."""
    ids = F.sum(F.xxhash64("response_id").cast("decimal(38,0)"))
    return sorted((r[0], str(r[1])) for r in responses.groupBy("batch_id").agg(ids).collect())


def _digest(contents: list[tuple]) -> str:
    return hashlib.sha256(str(contents).encode()).hexdigest()[:16]


def _note_loaded(store: TableStore, batch_id: int | None, responses: DataFrame) -> None:
    if batch_id is not None:
        store.mark_loaded(responses.withColumn("batch_id", F.lit(batch_id).cast("long")), [batch_id])


# ------------------------------------------------------------ replay
@dataclass
class ReplayPlan:
    """Lazy frames of a set-based replay of several batches."""
    kept: DataFrame
    rejects: DataFrame
    new_artists: DataFrame
    new_albums: DataFrame
    tracks: DataFrame
    new_plays: DataFrame
    audit: DataFrame


def batch_cursors(flat: DataFrame, latest: DataFrame, landing_epoch: dt.datetime,
                  buffer_minutes: int = BUFFER_MINUTES,
                  fallback_hours: int = FALLBACK_HOURS) -> DataFrame:
    """``(listener_id, batch_id, cursor)`` for every listener and batch it
    appears in, as if the batches had been loaded one after the other.

    ``latest`` has the latest plays that are stored, by listener and landing
    batch; a NULL batch is older than all others.
    """
    new = flat.groupBy("listener_id", "batch_id").agg(F.max("played_at").alias("landed"))
    old = latest.join(new.select("listener_id").distinct(), "listener_id", "left_semi")
    rows = (new.withColumn("stored", F.lit(None).cast("timestamp"))
            .unionByName(old.select("listener_id", "batch_id", F.lit(None).cast("timestamp").alias("landed"),
                                    F.col("last_played_at").alias("stored")))
            .groupBy("listener_id", "batch_id").agg(F.max("landed").alias("landed"), F.max("stored").alias("stored")))
    epoch_ms = int(landing_epoch.timestamp() * 1000)
    fallback = (F.timestamp_millis(F.lit(epoch_ms) + F.col("batch_id") * F.lit(DAY_MS))
                - F.expr(f"INTERVAL {int(fallback_hours)} HOURS"))
    listener = Window.partitionBy("listener_id")
    earlier = listener.orderBy(F.col("batch_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    # A listener without stored plays starts its history at the first batch
    # holding an item newer than that batch's look-back limit.
    first = F.min(F.when(F.col("landed") > fallback, F.col("batch_id"))).over(listener)
    counts = F.max("stored").over(earlier).isNotNull() | (F.col("batch_id") >= first)
    rows = rows.withColumn("left", F.greatest("stored", F.when(counts, F.col("landed"))))
    cursor = F.coalesce(F.max("left").over(earlier) - F.expr(f"INTERVAL {int(buffer_minutes)} MINUTES"), fallback)
    return (rows.select("listener_id", "batch_id", "landed", F.timestamp_millis(F.unix_millis(cursor)).alias("cursor"))
            .filter(F.col("landed").isNotNull()).drop("landed"))


def replay_ingest(responses: DataFrame, stored: dict[str, DataFrame], landing_epoch: dt.datetime, *,
                  buffer_minutes: int = BUFFER_MINUTES, fallback_hours: int = FALLBACK_HOURS,
                  latest: DataFrame | None = None,
                  fix: Callable[[DataFrame], DataFrame] | None = None,
                  plays_since: Callable[[dt.datetime], DataFrame] | None = None) -> ReplayPlan:
    """Plan the effect of loading every batch in ``responses`` in ascending
    ``batch_id`` order on top of ``stored`` (artists, albums, tracks, plays).

    Copies of a response need no dedupe here: they share arrival positions
    and values, so first and last arrivals and distinct counts are unchanged.
    ``latest`` has the latest plays by listener and landing batch; without it,
    the stored plays count as older than all batches.
    ``fix`` stores the kept rows, which every output shares, and returns them;
    with it, ``plays_since`` can supply only the stored plays at or after the
    earliest kept play, the only ones a kept key can match.
    """
    fields = item_fields(landed_items(responses))
    flat = flat_from_fields(fields)
    if latest is None:
        latest = latest_stored_play(stored["plays"]).withColumn("batch_id", F.lit(None).cast("long"))
    cursors = batch_cursors(flat, latest, landing_epoch, buffer_minutes, fallback_hours)
    kept = (flat.join(cursors, ["listener_id", "batch_id"], "inner")
            .filter(F.col("played_at") > F.col("cursor")).drop("cursor"))
    key_plays = stored["plays"]
    if fix is not None:
        kept = fix(kept)
        if plays_since is not None:
            since = kept.agg(F.min("played_at")).first()[0]
            if since is not None:
                key_plays = plays_since(since)

    new_artists = insert_if_absent(kept, stored["artists"], ARTIST_KEYS, ARTIST_VALUES)
    new_albums = insert_if_absent(kept, stored["albums"], ALBUM_KEYS, ALBUM_VALUES)
    tracks = upsert_columns(kept, stored["tracks"], TRACK_KEYS, TRACK_UPDATES, TRACK_COLUMNS)
    new_plays = insert_if_absent(kept, key_plays, PLAY_KEYS, PLAY_VALUES)
    audit = replay_audit(responses, fields, kept, new_artists, new_albums, new_plays)
    rejects = (fields.filter(F.col("reject_reason").isNotNull())
               .select("response_id", "item_pos", "listener_id", F.col("reject_reason").alias("reason"),
                       "played_at_text", "track_name", "batch_id")
               .dropDuplicates(["response_id", "item_pos"]))
    return ReplayPlan(kept, rejects, new_artists, new_albums, tracks, new_plays, audit)


def replay_audit(responses: DataFrame, fields: DataFrame, kept: DataFrame, new_artists: DataFrame,
                 new_albums: DataFrame, new_plays: DataFrame) -> DataFrame:
    """Per batch the audit rows its own run would have written:
    ``(batch_id, seq, table_name, status, row_count)``."""
    batches = responses.select("batch_id").distinct()
    items = fields.groupBy("batch_id").agg(F.count(F.lit(1)).alias("items"))
    kept_stats = (kept.groupBy("batch_id", "track_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count("artist_id").alias("na"),
                       F.count("album_id").alias("nb"))
                  .groupBy("batch_id")
                  .agg(F.sum("n").alias("rows"), F.sum("na").alias("artist_rows"),
                       F.sum("nb").alias("album_rows"), F.count("track_id").alias("tracks")))

    def inserted(df, name):
        return (df.groupBy(F.col("first_arrival.batch_id").alias("batch_id"))
                .agg(F.count(F.lit(1)).alias(name)))

    s = (batches.join(items, "batch_id", "left").join(kept_stats, "batch_id", "left")
         .join(inserted(new_artists, "ins_artists"), "batch_id", "left")
         .join(inserted(new_albums, "ins_albums"), "batch_id", "left")
         .join(inserted(new_plays, "ins_plays"), "batch_id", "left")
         .na.fill(0))

    def row(seq, table, status, count):
        return F.struct(F.lit(seq).alias("seq"), F.lit(table).alias("table_name"),
                        status.alias("status") if not isinstance(status, str) else F.lit(status).alias("status"),
                        count.cast("long").alias("row_count"))

    def status(nonempty):
        return F.when(nonempty, F.lit(SUCCESS)).otherwise(F.lit(SKIP))

    def count(nonempty, n):
        return F.when(nonempty, n).otherwise(F.lit(0))

    has_rows = F.col("rows") > 0
    full = F.array(
        row(0, "ALL", START, F.lit(0)),
        row(1, "artists", status(F.col("artist_rows") > 0), count(F.col("artist_rows") > 0, F.col("ins_artists"))),
        row(2, "albums", status(F.col("album_rows") > 0), count(F.col("album_rows") > 0, F.col("ins_albums"))),
        row(3, "tracks", status(has_rows), count(has_rows, F.col("tracks"))),
        row(4, "plays", status(has_rows), count(has_rows, F.col("ins_plays"))),
        row(5, "ALL", SUCCESS, F.col("ins_plays")),
    )
    empty = F.array(row(0, "ALL", START, F.lit(0)), row(1, "ALL", SUCCESS, F.lit(0)))
    return (s.select("batch_id", F.explode(F.when(F.col("items") > 0, full).otherwise(empty)).alias("r"))
            .select("batch_id", F.col("r.seq").cast("int").alias("seq"), "r.table_name",
                    "r.status", "r.row_count"))


def apply_replay(store: TableStore, responses: DataFrame, landing_epoch: dt.datetime, *,
                 buffer_minutes: int = BUFFER_MINUTES,
                 fallback_hours: int = FALLBACK_HOURS) -> DataFrame:
    """Load a backlog of batches into the store as one job.

    Responses that a finished run has loaded are left out, so a rerun inserts
    nothing, and of a batch that landed in parts the missing ones are loaded.
    A job that stopped on the way loads the same rows when it is run again.  Writes go in load order, plays last; the
    audit rows of every applied batch are appended at the end and returned.  If
    a table load fails, its ``FAILURE`` rows are appended and the error raised.
    """
    checkpoint_root(store.spark)
    store.recover_replace("tracks")
    store.create_missing()
    store.ensure_latest_plays()
    responses = store.not_loaded(responses)
    contents = _contents(responses)
    batches = [batch_id for batch_id, _ in contents]
    stage = "ALL"
    try:
        stored = {name: store.read(name) for name in ("artists", "albums", "tracks", "plays")}
        plan = replay_ingest(responses, stored, landing_epoch, buffer_minutes=buffer_minutes,
                             fallback_hours=fallback_hours, latest=store.read("latest_plays"),
                             fix=lambda kept: kept.checkpoint(eager=True), plays_since=store.read_plays_since)
        audit = plan.audit.checkpoint(eager=True)
        keys = ["response_id", "item_pos"]
        store.append("rejects", plan.rejects.join(store.read("rejects").select(*keys), keys, "left_anti"))
        stage = "artists"
        store.append("artists", plan.new_artists)
        stage = "albums"
        store.append("albums", plan.new_albums)
        stage = "tracks"
        store.replace("tracks", plan.tracks)
        stage = "plays"
        store.append("plays", plan.new_plays)
        store.note_first_heard(plan.kept)
        store.note_track_values(plan.kept)
        store.note_latest_plays(plan.kept)
    except Exception:
        failed = [stage, "ALL"] if stage != "ALL" else ["ALL"]
        append_audit(store, [(None, i, name, FAILURE, 0, message_for(name, FAILURE, 0)) for i, name in enumerate(failed)])
        raise
    message = (F.when(F.col("status") == SKIP, F.lit("No new data."))
               .when(F.col("status") == START, F.lit("Load started."))
               .otherwise(F.concat(F.col("row_count").cast("string"), F.lit(" rows merged."))))
    append_audit_frame(store, audit.select(
        "batch_id", "seq", "table_name", "status", "row_count",
        message.alias("message"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("created_at")))
    store.mark_loaded(responses, batches)
    for batch_id in batches:
        store.mark_finished(batch_id)
    return audit
