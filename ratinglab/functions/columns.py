"""Scalar column expressions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten valid ratings: half stars from 0.5 to 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

SECONDS_PER_WEEK = 604800
# 1970-01-04 00:00 UTC, the first Sunday after the epoch.
FIRST_SUNDAY = 259200
# Half a week minus that offset: shifting by it turns "nearest Sunday" into a floor.
HALF_WEEK_SHIFT = SECONDS_PER_WEEK // 2 - FIRST_SUNDAY

# A timestamp at or above this many seconds is taken to be in milliseconds.
MILLISECOND_TS = 100_000_000_000

# The title pattern of a release year: '(' + four ASCII digits + ')'.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"

# Genre labels that mean "no genre".
NO_GENRES_LABEL = "(no genres listed)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating="rating") -> Column:
    """True for the ten half-star values; false for null and off-scale values."""
    r = col_(rating)
    return F.coalesce(r.isin(VALID_RATINGS), F.lit(False))


def week_seconds(ts="ts") -> Column:
    """Epoch seconds of the nearest Sunday 00:00 UTC; Wednesday 12:00 rounds up.

    Works on integers only, so it does not depend on the session time zone.
    """
    shifted = col_(ts) + F.lit(HALF_WEEK_SHIFT)
    return shifted - F.pmod(shifted, F.lit(SECONDS_PER_WEEK)) + F.lit(FIRST_SUNDAY)


def round_to_week(ts="ts") -> Column:
    """The rating week as a timestamp: the nearest Sunday 00:00 UTC."""
    return F.timestamp_seconds(week_seconds(ts))


def week_label(week="week") -> Column:
    """A week timestamp as ``yyyy-MM-dd`` text, computed in UTC whatever the session zone."""
    days = F.floor(F.unix_seconds(col_(week)) / F.lit(86400)).cast("int")
    # Years past 9999 print with a leading '+'; keep plain digits.
    return F.regexp_replace(F.date_from_unix_date(days).cast("string"), r"^\+", "")


def extract_release_year(title="title") -> Column:
    """The four digits of the first ``(YYYY)`` in the title, as text; null when absent."""
    t = col_(title)
    return F.nullif(F.regexp_extract(t, RELEASE_YEAR_PATTERN, 1), F.lit(""))


def bad_timestamp(ts="ts") -> Column:
    """Null, non-positive, or so large that it must be milliseconds."""
    t = col_(ts)
    return t.isNull() | (t <= 0) | (t >= F.lit(MILLISECOND_TS))


def rating_text(rating="rating") -> Column:
    """A rating with one decimal, as used in row ids.

    Valid half-star ratings take a decimal cast, which prints the same text
    as ``%.1f`` without a formatter call per row; other values use the
    formatter."""
    r = col_(rating)
    return F.when(is_valid_rating(r), r.cast("decimal(2,1)").cast("string")).otherwise(F.format_string("%.1f", r))
