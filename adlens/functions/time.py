"""Wall-clock text to timestamps, strictly and without time-zone shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WALL_CLOCK = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def wall_clock(c: Column | str) -> Column:
    """Parse exact ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``.

    Blank text, other layouts (``/`` separators, missing seconds, a trailing line
    break) and impossible dates give NULL. The result is the written wall-clock
    time, independent of the session time zone.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_WALL_CLOCK), c.try_cast("timestamp_ntz"))


def wall_clock_instant(c: Column | str) -> Column:
    """The same wall-clock text as a ``timestamp`` instant, read as UTC.

    Event-time watermarks need instants; reading the text as UTC keeps hour
    windows on the written hours whatever the session time zone is.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_WALL_CLOCK), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def hour_start(t: Column | str) -> Column:
    """The hour a wall-clock time falls in. Unlike ``date_trunc``, no clock change of the session's zone shifts it."""
    t = F.col(t) if isinstance(t, str) else t
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant written as its UTC wall-clock time (``timestamp_ntz``)."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.to_utc_timestamp(instant, F.current_timezone()).cast("timestamp_ntz")


def csv_field(c: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) comma-separated field of a line, NULL if missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.get(F.split(c, ","), index)
