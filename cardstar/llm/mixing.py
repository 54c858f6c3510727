"""Mixing the sources of a corpus to target weights by entropy balancing.

Every document gets a rate, the copies of it that the mix should hold on average. Of all
rates between 0 and a cap whose words add up to each source's target, entropy balancing
takes those closest to an even choice: an exponential tilt of the document's size, one
coefficient for each source. Newton steps over the whole corpus find the coefficients.
The rates are then rounded to whole copies, so that each source keeps its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstar.llm.tables import stored, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
CAP = 2
# Equal documents (same source and size) among which copies are dealt in one sorted task.
PART = 200


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source: ``rank`` (by code point, null last), its words and ``target``.

    ``share`` of all words is divided by the repeating ``weights``; no target exceeds
    ``CAP`` times its source's words, and what that leaves over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"),
                                         F.sum("docs").alias("source_docs"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1)
    most = CAP * F.col("source_size")
    # Sources fill up in the order of room for each unit of weight. The first that does not
    # fill up shows how much the rest get for a unit.
    order = Window.orderBy(F.col("room"), F.col("rank"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (ranked.withColumn("weight", weight.cast("double")).withColumn("room", most / F.col("weight"))
            .withColumn("filled", F.coalesce(F.sum(most).over(before), F.lit(0)))
            .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("unit", (share * F.sum("source_size").over(everything) - F.col("filled")) / F.col("weight_left"))
            .withColumn("unit", F.min(F.when(F.col("unit") <= F.col("room"), F.struct("room", "rank", "unit")))
                        .over(everything)["unit"])
            .select("rank", "source", "source_size", "source_docs",
                    F.least(most.cast("double"), F.coalesce("unit", F.lit(float("inf"))) * F.col("weight")).alias("target")))


def tilted_rate(tilt: Column, scaled: Column) -> Column:
    """Copies wanted of a document: 1 without tilt, towards 0 or the cap with it."""
    return CAP / (1 + F.exp(-tilt * scaled))


def balanced_tilts(sizes: DataFrame, targets: DataFrame, steps: int = 60, tolerance: float = 1e-9) -> DataFrame:
    """rank and ``tilt`` of each source, so that the tilted rates meet its target.

    One aggregate over the size counts gives gradient and curvature of the convex dual for
    all sources. A Newton step that leaves the interval known to hold the answer is
    replaced by halving it.
    """
    state = stored(targets.select("rank", "target", (F.col("source_size") / F.col("source_docs")).alias("mean"),
                                  F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"),
                                  (F.col("target") >= CAP * F.col("source_size")).alias("done")), "tilts")
    scaled = F.col("size") / F.col("mean")
    part = tilted_rate(F.col("tilt"), scaled) / CAP
    for _ in range(steps):
        if state.where(~F.col("done")).isEmpty():
            break
        slopes = (sizes.join(state.where(~F.col("done")), "rank").groupBy("rank")
                  .agg(F.sum(F.col("docs") * F.col("size") * CAP * part).alias("words"),
                       F.sum(F.col("docs") * F.col("size") * CAP * part * (1 - part) * scaled).alias("curve")))
        over = F.col("words") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - (F.col("words") - F.col("target")) / F.nullif(F.col("curve"), F.lit(0.0))
        met = F.abs(F.col("words") - F.col("target")) <= tolerance * F.col("target")
        moved = (state.join(slopes, "rank", "left")
                 .withColumn("met", F.col("done") | F.coalesce(met, F.lit(True)))
                 .withColumn("new_low", low).withColumn("new_high", high)
                 .withColumn("next", F.when((newton > F.col("new_low")) & (newton < F.col("new_high")), newton)
                             .otherwise((F.col("new_low") + F.col("new_high")) / 2)))
        state = stored(moved.select(
            "rank", "target", "mean", F.when(F.col("met"), F.col("tilt")).otherwise(F.col("next")).alias("tilt"),
            F.when(F.col("met"), F.col("low")).otherwise(F.col("new_low")).alias("low"),
            F.when(F.col("met"), F.col("high")).otherwise(F.col("new_high")).alias("high"),
            F.col("met").alias("done")), "tilts")
    return state.select("rank", "mean", "tilt")


def whole_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """Copies for all documents of each size, so that the source's words add up.

    The largest sizes go first; what rounding leaves over or short passes on to the next.
    """
    sizes = sizes.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, docs, rate in zip(sizes["size"], sizes["docs"], sizes["rate"]):
        owed += size * docs * rate
        copies.append(int(np.clip(np.round(owed / size), np.floor(docs * rate), np.ceil(docs * rate))) if size else 0)
        owed -= copies[-1] * size
    return sizes[["rank", "size", "docs"]].assign(copies=copies)


def mixed_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 seed: int = 20240301) -> DataFrame:
    """doc_id, size (words), source_size, target (of its source) and copies (0 to 2) of each document.

    The documents of one source and size that get a copy more than the others are chosen by
    a seeded hash of doc_id, so reruns agree. Documents without words get no copies; a null
    source is a source; an empty table gives an empty result.
    """
    words = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    counted = words.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"))
    targets = stored(source_targets(counted, weights, share), "targets")
    sizes = stored(counted.join(targets.select("rank", F.col("source").alias("_source")),
                                F.col("source").eqNullSafe(F.col("_source"))).select("rank", "size", "docs"), "sizes")
    rate = (F.when(F.col("target") >= CAP * F.col("source_size"), F.lit(float(CAP)))
            .otherwise(tilted_rate(F.col("tilt"), F.col("size") / F.col("mean"))))
    rated = (sizes.join(balanced_tilts(sizes, targets), "rank").join(targets, "rank")
             .select("rank", "size", "docs", rate.alias("rate")))
    # A group holds one row for each size that occurs, however many documents there are.
    classes = stored(rated.groupBy("rank").applyInPandas(whole_copies, "rank int, size long, docs long, copies long")
                     .join(targets, "rank").drop("rank", "source_docs")
                     .select(F.col("source").alias("_source"), F.col("size").alias("_size"), "docs", "copies",
                             "source_size", "target"), "copies")

    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    members = stored(words.join(classes, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
                     .drop("_source", "_size")
                     .withColumn("part", F.pmod(order, F.ceil(F.col("docs") / PART))), "members")
    group = ["source", "size"]
    extra = F.col("copies") % F.col("docs")
    upto = Window.partitionBy(*group).orderBy("part")
    due = lambda end: F.expr(f"cast({end} as decimal(38,0)) * extra div docs")
    parts = stored(members.withColumn("extra", extra)
                   .groupBy(*group, "part", "docs", "extra").agg(F.count(F.lit(1)).alias("own"))
                   .withColumn("end", F.sum("own").over(upto))
                   .select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("part").alias("_part"),
                           (due("end") - due("(end - own)")).alias("more")), "extra-copies")
    placed = Window.partitionBy(*group, "part").orderBy(order, "doc_id")
    return (members.withColumn("place", F.row_number().over(placed))
            .join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
                  & (F.col("part") == F.col("_part")))
            .select("doc_id", "size", "source_size", "target",
                    (F.expr("copies div docs") + (F.col("place") <= F.col("more")).cast("long")).alias("copies")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The documents of the mix: each as many times as it has copies."""
    # Rows that share a doc_id may differ in copies; each row then takes the largest.
    copies = stored(mixed_copies(docs, weights, share).groupBy(F.col("doc_id").alias("_doc"))
                    .agg(F.max("copies").alias("_copies")).where(F.col("_copies") > 0), "mix")
    return (docs.join(copies, F.col("doc_id") == F.col("_doc"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
            .select(*[docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1, 2 takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixed_copies(docs).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"), "copies")
