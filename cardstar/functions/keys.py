"""Load stamps, validity bounds, change tests and surrogate keys."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of the validity interval of an active dimension version.
OPEN_END = dt.datetime(3000, 1, 1, 0, 0, 0)
OPEN_END_TEXT = "3000-01-01 00:00:00"


def open_end() -> Column:
    """The end time of an active version as a timestamp literal (UTC session)."""
    return F.to_timestamp(F.lit(OPEN_END_TEXT))


def run_stamp(ts: Column | str, run_hour: int = 6,
              first_run: str = "2024-03-01 06:00:00") -> Column:
    """The daily run that takes a file: the first ``run_hour``:00 at or after ``ts``.

    Files that landed before the first scheduled run go to the first run.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    shifted = ts - F.make_dt_interval(F.lit(0), F.lit(run_hour), F.lit(0), F.lit(0.000001))
    day = F.date_trunc("day", shifted)
    run = day + F.make_dt_interval(F.lit(1), F.lit(run_hour))
    return F.greatest(run, F.to_timestamp(F.lit(first_run)))


def differs(left: Column, right: Column) -> Column:
    """True when two values differ; null against a value differs, two nulls do not."""
    return ~left.eqNullSafe(right)


def any_differs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """OR of :func:`differs` over column pairs; false when there is nothing to compare."""
    result = F.lit(False)
    for left, right in pairs:
        result = result | differs(left, right)
    return result


def surrogate_key(keys: list[str], start: Column | str, prefix: str = "") -> Column:
    """A deterministic, opaque surrogate key for one dimension version.

    SHA-256 of the length-prefixed business-key values and the version start in
    microseconds. Length prefixes keep ('ab', 'c') and ('a', 'bc') apart, and the
    start time keeps versions of one key apart, so the key is unique per version and
    a replayed load reproduces it exactly.
    """
    start = F.col(start) if isinstance(start, str) else start
    parts = [F.lit(prefix)]
    for name in keys:
        text = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text),
                                F.lit("-")))
    parts.append(F.unix_micros(start).cast("string"))
    return F.sha2(F.concat_ws("|", *parts), 256)
