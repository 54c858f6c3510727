"""Versioned dimensions (SCD type 2): first load, incremental apply and one-pass history.

A version carries its source columns plus ``surrogate_key``, ``is_active`` and the
half-open validity interval ``[start_date, end_date)``; an active version ends at
3000-01-01 00:00:00. Closing a changed version and opening its successor happen in
one plan with one ``as_of``, so a key's intervals always abut.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstar.functions.keys import any_differs, open_end, surrogate_key
from cardstar.functions.memo import per_application
from cardstar.operators.scd1 import latest_per_key
from cardstar.specs import SCD2_COLUMNS


def _ts(as_of: dt.datetime | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(as_of))


def compared_columns(source: DataFrame, keys: Sequence[str], sequence_col: str,
                     exclude: Sequence[str] = ()) -> list[str]:
    """Columns whose change opens a version: all but keys, sequence and SCD2 columns."""
    skip = set(keys) | {sequence_col} | set(SCD2_COLUMNS) | set(exclude)
    return [c for c in source.columns if c not in skip]


def scd2_initial(source: DataFrame, keys: Sequence[str], as_of) -> DataFrame:
    """First load: every source row becomes an open version starting at ``as_of``."""
    start = _ts(as_of)
    return source.select(
        surrogate_key(list(keys), start).alias("surrogate_key"), *source.columns,
        F.lit(True).alias("is_active"), start.alias("start_date"),
        open_end().alias("end_date"))


def pad_columns(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Add source columns the dimension lacks, as nulls of the source type."""
    missing = [f for f in source.schema.fields if f.name not in dim.columns]
    return dim.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}) if missing else dim


def scd2_merge(active: DataFrame | None, source: DataFrame, keys: Sequence[str], as_of,
               sequence_col: str = "modifiedDate", exclude: Sequence[str] = ()) -> DataFrame:
    """One load against the active versions. ``change`` says what becomes of each row: ``kept``, ``closed`` or ``opened``.

    * key without an active version: open the source row;
    * source strictly newer by ``sequence_col`` and some compared column differs
      (null against a value differs): close the active version at ``as_of`` and
      open the source row;
    * otherwise nothing; the active version keeps its own ``sequence_col``.

    Keys absent from the source stay active. A load that is replayed on its own result keeps every row.
    One full outer join of the active versions with the source yields every output
    row through a single explode, so the step is one shuffle on the key and does not
    read the closed versions. Without versions this is :func:`scd2_initial`.

    Source rows with a null key are left out. Of those that share a key the highest
    sequence counts, then the greatest values from left to right.
    """
    for key in keys:
        source = source.where(F.col(key).isNotNull())
    source = latest_per_key(source, keys, [sequence_col, *[c for c in source.columns if c not in (*keys, sequence_col)]])
    if active is None:
        return scd2_initial(source, keys, as_of).withColumn("change", F.lit("opened"))
    start = _ts(as_of)
    active = pad_columns(active, source)
    data_cols = list(source.columns)
    compare = compared_columns(source, keys, sequence_col, exclude)
    out_cols = ["surrogate_key", *data_cols, "is_active", "start_date", "end_date"]

    t = active.select(*[F.col(c).alias(f"t__{c}") for c in out_cols], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in data_cols], F.lit(True).alias("s__present"))
    cond = [t[f"t__{k}"] == s[f"s__{k}"] for k in keys]
    joined = t.join(s, on=cond, how="full_outer")

    t_here = F.col("t__present").isNotNull()
    s_here = F.col("s__present").isNotNull()
    newer = F.coalesce(F.col(f"s__{sequence_col}") > F.col(f"t__{sequence_col}"), F.lit(False))
    changed = any_differs((F.col(f"t__{c}"), F.col(f"s__{c}")) for c in compare)
    close = t_here & s_here & newer & changed
    opened = s_here & (~t_here | close)

    kept_row = F.struct(
        F.col("t__surrogate_key").alias("surrogate_key"),
        *[F.col(f"t__{c}").alias(c) for c in data_cols],
        (~close).alias("is_active"),
        F.col("t__start_date").alias("start_date"),
        F.when(close, start).otherwise(F.col("t__end_date")).alias("end_date"),
        F.when(close, "closed").otherwise("kept").alias("change"))
    new_row = F.struct(
        surrogate_key([f"s__{k}" for k in keys], start).alias("surrogate_key"),
        *[F.col(f"s__{c}").alias(c) for c in data_cols],
        F.lit(True).alias("is_active"), start.alias("start_date"), open_end().alias("end_date"),
        F.lit("opened").alias("change"))
    rows = F.array(F.when(t_here, kept_row), F.when(opened, new_row))
    return joined.select(F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("v")).select("v.*")


def _merge_whole(dim: DataFrame | None, source: DataFrame, *how) -> DataFrame:
    """:func:`scd2_merge` of a whole dimension; its closed versions are kept as they are."""
    if dim is None:
        return scd2_merge(None, source, *how)
    merged = scd2_merge(dim.where("is_active"), source, *how)
    closed = pad_columns(dim, source).where("NOT is_active").withColumn("change", F.lit("kept"))
    return merged.unionByName(closed.select(*merged.columns))


def scd2_apply(dim: DataFrame | None, source: DataFrame, keys: Sequence[str], as_of,
               sequence_col: str = "modifiedDate", exclude: Sequence[str] = ()) -> DataFrame:
    """The whole dimension after one load, by the rules of :func:`scd2_merge`."""
    return _merge_whole(dim, source, keys, as_of, sequence_col, exclude).drop("change")


def scd2_changes(dim: DataFrame, source: DataFrame, keys: Sequence[str],
                 sequence_col: str = "modifiedDate", exclude: Sequence[str] = ()) -> DataFrame:
    """Per source key with an active version and a strictly newer sequence: the names
    of compared columns that differ null-safely, in table column order."""
    compare = compared_columns(source, keys, sequence_col, exclude)
    active = dim.where(F.col("is_active"))
    t = active.select(*keys, *[F.col(c).alias(f"t__{c}") for c in compare + [sequence_col]])
    s = source.select(*keys, *[F.col(c).alias(f"s__{c}") for c in compare + [sequence_col]])
    j = s.join(t, list(keys), "inner").where(F.col(f"s__{sequence_col}") > F.col(f"t__{sequence_col}"))
    names = F.array(*[F.when(any_differs([(F.col(f"t__{c}"), F.col(f"s__{c}"))]), F.lit(c))
                      for c in compare]) if compare else F.array().cast("array<string>")
    changed = F.filter(names, lambda x: x.isNotNull())
    return j.select(*keys, changed.alias("changed_columns"))


@per_application
def _history_exprs(keys: tuple[str, ...], sequence_col: str, compare: tuple[str, ...],
                   columns: tuple[str, ...]) -> tuple[Column, list[Column]]:
    w = Window.partitionBy(*keys).orderBy(sequence_col)
    first = F.lag(F.col(sequence_col)).over(w).isNull()
    changed = first | any_differs((F.col(c), F.lag(F.col(c)).over(w)) for c in compare)
    next_start = F.lead(F.col(sequence_col)).over(w)
    select = [surrogate_key(list(keys), F.col(sequence_col)).alias("surrogate_key"),
              *[F.col(c) for c in columns],
              next_start.isNull().alias("is_active"), F.col(sequence_col).alias("start_date"),
              F.coalesce(next_start, open_end()).alias("end_date")]
    return changed, select


def scd2_history(snapshots: DataFrame, keys: Sequence[str], sequence_col: str = "modifiedDate",
                 exclude: Sequence[str] = ()) -> DataFrame:
    """Rebuild a versioned dimension in one pass from its per-load source rows.

    ``snapshots`` holds, per key, the source row each load saw, with
    ``sequence_col`` equal to that load's time (one row per key and load). Applying
    :func:`scd2_apply` load by load opens a version exactly where a row differs
    null-safely from the key's previous row, so the history is a ``lag`` over each
    key's rows: one shuffle on the key, with at most one row per key and load.
    """
    compare = compared_columns(snapshots, keys, sequence_col, exclude)
    changed, select = _history_exprs(tuple(keys), sequence_col, tuple(compare), tuple(snapshots.columns))
    versions = snapshots.withColumn("_opens", changed).where(F.col("_opens")).drop("_opens")
    return versions.select(*select)


def dimension_as_of(dim: DataFrame, ts) -> DataFrame:
    """The versions valid at ``ts``: ``start_date <= ts < end_date``."""
    at = _ts(ts)
    return dim.where((F.col("start_date") <= at) & (at < F.col("end_date")))


def versions_at(dim: DataFrame, instants: Sequence[str]) -> DataFrame:
    """The versions valid at each of several instants, as ``at``; the dimension is read once."""
    covered = F.filter(F.array(*map(_ts, instants)), lambda at: (F.col("start_date") <= at) & (at < F.col("end_date")))
    return dim.withColumn("at", F.explode(covered))


def active_keys(dim: DataFrame, keys: Sequence[str], sk_name: str) -> DataFrame:
    """Current versions only, as business key and renamed surrogate key."""
    return dim.where(F.col("is_active")).select(*keys, F.col("surrogate_key").alias(sk_name))


def scd2_expire(dim: DataFrame, source: DataFrame, keys: Sequence[str], as_of,
                sequence_col: str = "modifiedDate", exclude: Sequence[str] = ()) -> DataFrame:
    """The existing versions after a load: changed ones closed at ``as_of``, the rest as
    they were. Together with :func:`scd2_new_versions` this is :func:`scd2_apply`."""
    return _merge_whole(dim, source, keys, as_of, sequence_col, exclude).where("change != 'opened'").drop("change")


def scd2_new_versions(dim: DataFrame | None, source: DataFrame, keys: Sequence[str], as_of,
                      sequence_col: str = "modifiedDate", exclude: Sequence[str] = ()) -> DataFrame:
    """The versions a load opens: new keys and keys whose active version it closes. None if it is replayed."""
    return _merge_whole(dim, source, keys, as_of, sequence_col, exclude).where("change = 'opened'").drop("change")
