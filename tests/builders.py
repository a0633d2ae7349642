"""Small landed responses built inside tests."""

from __future__ import annotations

from encore import schemas


def item(played_at, track_id, name, artists, album_id, release, ms, popularity,
         album_name=None, album_type="album", precision=None):
    """One landed item; ``artists`` is a list of (id, name) pairs."""
    if precision is None:
        precision = {4: "year", 7: "month"}.get(len(release or ""), "day")
    return {
        "played_at": played_at,
        "track": None if track_id is ... else {
            "id": track_id, "name": name, "duration_ms": ms, "popularity": popularity,
            "explicit": False,
            "artists": None if artists is None else [{"id": a, "name": n} for a, n in artists],
            "album": {"id": album_id, "name": album_name or (album_id.upper() if album_id else None),
                      "album_type": album_type, "release_date": release,
                      "release_date_precision": precision},
        },
        "context": None,
    }


def responses_frame(spark, rows):
    """``rows``: (response_id, batch_id, listener_id, fetched_at, items)."""
    return spark.createDataFrame(rows, schemas.RESPONSES)
