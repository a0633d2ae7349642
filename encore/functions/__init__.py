"""Column expressions: pure ``Column -> Column`` functions, all JVM-side."""

from encore.functions.clock import (
    LOCAL_OFFSET_HOURS,
    calendar_parts,
    day_type,
    epoch_millis,
    from_epoch_millis,
    local_date_bounds_utc,
    parse_played_at,
    played_date,
    to_local_time,
    utc_date,
)
from encore.functions.dates import (
    default_period,
    parse_release_date,
    previous_period_start,
)
from encore.functions.measures import (
    ms_to_minutes,
    percent_label,
    relative_change,
)
from encore.functions.nested import primary_artist

__all__ = [
    "LOCAL_OFFSET_HOURS",
    "calendar_parts",
    "day_type",
    "default_period",
    "epoch_millis",
    "from_epoch_millis",
    "local_date_bounds_utc",
    "ms_to_minutes",
    "parse_played_at",
    "parse_release_date",
    "percent_label",
    "played_date",
    "previous_period_start",
    "primary_artist",
    "relative_change",
    "to_local_time",
    "utc_date",
]
