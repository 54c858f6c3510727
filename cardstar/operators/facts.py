"""Fact loading: insert unseen transactions, fill surrogate keys, star joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardstar.functions.memo import per_application
from cardstar.specs import LinkSpec


def unmatched_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows with no match in ``target`` on the keys (a keyed EXCEPT)."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti")


def insert_new_facts(known: DataFrame, batch: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Batch rows whose id is not yet stored; an id repeated within the batch is kept
    as often as it occurs, and stored rows are never updated.

    Only the id column of the stored fact is read. It is first reduced to ids of the batch: a batch is
    small beside the fact, so its ids can be sent to where the stored ones are read, which then need no shuffle.
    """
    repeated = known.select(id_col).join(batch.select(id_col), id_col, "left_semi")
    return unmatched_rows(batch, repeated, [id_col])


def key_placeholders(fact: DataFrame, links: Sequence[LinkSpec]) -> DataFrame:
    """Add the surrogate key columns as null strings where they are missing."""
    return fact.withColumns({l.sk_col: F.lit(None).cast("string")
                             for l in links if l.sk_col not in fact.columns})


def fill_surrogate_keys(fact: DataFrame, lookups: dict[str, DataFrame],
                        links: Sequence[LinkSpec]) -> DataFrame:
    """Fill null surrogate keys from the active versions; a filled key never changes.

    ``lookups`` maps each link's surrogate key column to (business key, surrogate key)
    rows of the active versions, one per key. Rows without a match stay null and are
    retried by the next load.
    """
    out = key_placeholders(fact, links)
    for link in links:
        lookup = lookups[link.sk_col].select(
            F.col(link.dim_key).alias(f"_k_{link.sk_col}"),
            F.col(link.sk_col).alias(f"_v_{link.sk_col}"))
        out = (out.join(lookup, F.col(link.fact_key) == F.col(f"_k_{link.sk_col}"), "left")
               .withColumn(link.sk_col, F.coalesce(F.col(link.sk_col), F.col(f"_v_{link.sk_col}")))
               .drop(f"_k_{link.sk_col}", f"_v_{link.sk_col}"))
    return out


def first_loads(rows: DataFrame, id_col: str = "transaction_id",
                load_col: str = "modifiedDate") -> DataFrame:
    """Rows a load-by-load insert of unseen ids keeps: those loaded with the earliest
    load time of their id (all of them when an id repeats within that load).

    ``rank() = 1`` is limited on the map side, so later resends of an id do not reach the
    shuffle, and the rows are read once.
    """
    rank = F.rank().over(Window.partitionBy(id_col).orderBy(load_col))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


@per_application
def _link_exprs(link: LinkSpec, load_col: str, carry: tuple[tuple[str, str], ...]):
    w = Window.partitionBy(link.dim_key)
    version_cols = [
        F.col(link.dim_key).alias("_dk"), F.col("surrogate_key").alias("_sk"),
        F.col("start_date").alias("_start"), F.col("end_date").alias("_end"),
        F.min("start_date").over(w).alias("_first"),
        *[F.col(src).alias(dst) for src, dst in carry]]
    at = F.greatest(F.col(load_col), F.col("_first"))
    # With the hash as a second key the versions, grouped by their key alone so far, are shuffled for this join.
    # Only then does Spark spread the facts of a very frequent key over several tasks.
    same_key = (F.xxhash64(link.fact_key) == F.xxhash64("_dk")) & (F.col(link.fact_key) == F.col("_dk"))
    cond = same_key & (F.col("_start") <= at) & (at < F.col("_end"))
    return version_cols, cond, at


def link_history(fact: DataFrame, dim: DataFrame, link: LinkSpec,
                 load_col: str = "modifiedDate", carry: dict[str, str] | None = None,
                 fill_run_as: str | None = None) -> DataFrame:
    """Fill one link in one pass, as load-by-load key filling would have left it.

    With ``R`` the later of the row's load time and the first start of its key, the
    key is the version valid at ``R``; a business key without versions stays null.
    This is an equi-join on the business key with a range condition, so the version
    lookup never pairs rows of different keys. ``carry`` maps version columns to
    output names, so a star query takes the linked version's attributes from this
    same join instead of joining again on the surrogate key. ``fill_run_as`` names a
    column for the load that filled the key (``R``; null while the key stays null).
    """
    carry_items = tuple(sorted((carry or {}).items()))
    version_cols, cond, at = _link_exprs(link, load_col, carry_items)
    versions = dim.select(*version_cols)
    out = fact.join(versions, cond, "left").withColumn(link.sk_col, F.col("_sk"))
    if fill_run_as:
        out = out.withColumn(fill_run_as, F.when(F.col("_sk").isNotNull(), at))
    return out.drop("_dk", "_sk", "_start", "_end", "_first")


def star_join(fact: DataFrame, dims: dict[str, tuple[DataFrame, dict[str, str]]]) -> DataFrame:
    """Join facts to the dimension versions their surrogate keys name.

    ``dims`` maps a surrogate key column of the fact to (dimension, {dimension
    column: output name}). Left joins keep every fact row; an unlinked key gives
    null attributes.
    """
    out = fact
    for sk_col, (dim, columns) in dims.items():
        side = dim.select(F.col("surrogate_key").alias(f"_sk_{sk_col}"),
                          *[F.col(src).alias(dst) for src, dst in columns.items()])
        out = out.join(side, F.col(sk_col) == F.col(f"_sk_{sk_col}"), "left").drop(f"_sk_{sk_col}")
    return out
