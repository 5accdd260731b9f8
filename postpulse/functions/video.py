"""Video column functions: ISO-8601 durations and watch links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WATCH_PREFIX = "https://www.youtube.com/watch?v="

# P, optional weeks and days, then optionally T with hours, minutes and seconds
# (seconds may carry a fraction after '.' or ',').  Years and months are not accepted.
DURATION = r"^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z"

_UNIT_SECONDS = [(1, 604800), (2, 86400), (3, 3600), (4, 60), (5, 1)]


def duration_minutes(iso) -> Column:
    """Whole minutes of a duration, fractions of seconds dropped; null when invalid or too long for a number."""
    iso = F.col(iso) if isinstance(iso, str) else iso
    amounts = [F.regexp_extract(iso, DURATION, g) for g, _ in _UNIT_SECONDS]
    parts = [F.when(n == "", F.lit(0).cast("bigint")).otherwise(F.try_multiply(n.try_cast("bigint"), F.lit(secs)))
             for n, (_, secs) in zip(amounts, _UNIT_SECONDS, strict=True)]
    total = parts[0]
    for p in parts[1:]:
        total = F.try_add(total, p)
    valid = iso.rlike(DURATION) & iso.rlike(r"\d")
    return F.when(valid, F.floor(total / 60).cast("bigint"))


def watch_url(video_id) -> Column:
    video_id = F.col(video_id) if isinstance(video_id, str) else video_id
    return F.concat(F.lit(WATCH_PREFIX), video_id)


def words(text) -> Column:
    """Distinct lower-cased runs of Unicode letters and digits."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0))
