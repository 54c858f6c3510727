"""Latest row per key and the current-state (SCD type 1) upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstar.functions.memo import per_application


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@per_application
def _rank_by_names(keys: tuple[str, ...], order_by: tuple[str, ...]) -> Column:
    order = [F.col(c).desc_nulls_last() for c in order_by]
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order_by``, compared left to right with
    nulls lowest.

    ``row_number() = 1`` over the key lets Spark insert a partial group limit before
    the shuffle: every map task keeps only its best row per key, so a key holding a
    large share of all rows never reaches one task in full. ``count_as`` adds the
    number of input rows per key from a separate grouped count (also reduced on the
    map side) joined back on the key.
    """
    if all(isinstance(c, str) for c in order_by):
        rank = _rank_by_names(tuple(keys), tuple(order_by))
    else:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(
            *[_as_col(c).desc_nulls_last() for c in order_by]))
    best = df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
    if not count_as:
        return best
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
    return best.join(counts, [best[k].eqNullSafe(counts[k]) for k in keys]).select(
        *[best[c] for c in df.columns], counts[count_as])


def scd1_upsert(current: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                sequence_by: str, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """Insert new keys and replace whole rows of known keys; the highest sequence wins.

    Rows of ``changes`` with an equal sequence are ordered by ``tiebreak``. On an equal
    sequence an incoming row beats the stored one. A null attribute in the winner
    replaces a stored value; nothing is deleted. Columns of the result are those of
    ``current``, or of ``changes`` where there is no table yet.
    """
    if current is None:
        return latest_per_key(changes, keys, [sequence_by, *tiebreak])
    both = (changes.withColumn("_incoming", F.lit(1))
            .unionByName(current.withColumn("_incoming", F.lit(0)), allowMissingColumns=True))
    return latest_per_key(both, keys, [sequence_by, "_incoming", *tiebreak]).select(*current.columns)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                  batch_col: str | None = None) -> DataFrame:
    """Optional deduplication: one row per key, within each batch when ``batch_col`` is
    given (never across batches, so later changes of a key still arrive)."""
    group = [batch_col, *keys] if batch_col else list(keys)
    return latest_per_key(df, group, order_by)
