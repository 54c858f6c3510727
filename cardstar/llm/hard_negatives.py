"""Hard negatives for contrastive training, by bounds along a spanning tree of the anchors.

An anchor's positives are the rows of its own label with the highest scores; its hard negatives
are rows of other labels that score nearly as high. A score is an inner product. Near anchors
score alike: a score at the parent anchor, plus or minus the length of the edge times the
candidate's norm, bounds the score at the child. Down the tree only those candidates are scored
again whose bounds overlap the scores that are wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardstar.llm.cells import exact, into_cells
from cardstar.llm.tables import stored

POSITIVE = "anchor_id long, positive_id long, positive_score long"
NEGATIVE = f"{POSITIVE}, negative_id long, negative_score long"


def spanning_tree(anchors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Each anchor after its parent, with the length of the edge between them; the first has parent -1."""
    points = anchors.astype(np.float64)
    parent, edge = np.full(len(points), -1), np.full(len(points), np.inf)
    left = np.ones(len(points), bool)
    node = 0
    while True:
        left[node] = False
        yield node, int(parent[node]), float(edge[node])
        if not left.any():
            return
        length = np.sqrt(((points - points[node]) ** 2).sum(axis=1))
        nearer = left & (length < edge)
        parent[nearer], edge[nearer] = node, length[nearer]
        node = int(np.where(left, edge, np.inf).argmin())


def scores_in_reach(anchors: np.ndarray, vectors: np.ndarray, wanted: Callable[[int, np.ndarray], tuple]
                    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the candidates whose scores may be wanted, and their exact scores.

    wanted: for an anchor and the lower bounds of all scores, which candidates count and the
    least and greatest wanted score.
    """
    tree = list(spanning_tree(anchors))
    children = np.bincount([parent for _, parent, _ in tree if parent >= 0], minlength=len(anchors))
    norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for node, parent, edge in tree:
        if parent < 0:
            low = (vectors @ anchors[node]).astype(np.float64)
            high = low.copy()
        else:
            reach = edge * norms * (1 + 1e-9) + 1e-3  # rounded up
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        counts, floor, top = wanted(node, low)
        near = np.flatnonzero(counts & (high >= floor) & (low <= top))
        scores = (vectors @ anchors[node])[near] if 2 * len(near) > len(vectors) else vectors[near] @ anchors[node]
        low[near] = high[near] = scores
        if children[node]:
            bounds[node] = low, high
        yield node, near, scores


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        high = np.flatnonzero(scores >= kth)
        return high[np.lexsort((ids[high], -scores[high]))][:k]
    return np.lexsort((ids, -scores))[:k]


def mined(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
          **sizes: int) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    vectors: vec_id, label and ``values``, an array of longs. For each anchor and each of its
    ``positives`` best rows of the same label, the ``negatives`` best rows of other labels that score
    no more than the positive and at least ``least_percent`` percent of it; fewer if there are no
    more. Ties go to smaller ids. Rows with a null label or vector take no part, rows that share a
    vec_id count once, the least of them, and only vectors of equal length are compared. An
    anchor without positives, or a positive without such negatives, gives no row. sizes: as for
    ``into_cells``.
    """
    row = F.struct("label", "values")
    vectors = (vectors.where(F.col("label").isNotNull() & F.col("values").isNotNull())
               .groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*"))
    cells = into_cells(vectors, is_anchor, **sizes)

    def best_positives(frame: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(frame) and len(asking):
            points, anchors = exact(np.stack(frame["values"]), np.stack(asking["values"]))
            ids, labels = frame["vec_id"].to_numpy(), frame["label"].to_numpy()
            anchor_ids, anchor_labels, floors = (asking[x].to_numpy() for x in ("vec_id", "label", "floor"))

            def wanted(node: int, low: np.ndarray) -> tuple:
                counts = (labels == anchor_labels[node]) & (ids != anchor_ids[node])
                known = low[counts]
                kth = np.partition(known, -positives)[-positives] if len(known) >= positives else -np.inf
                return counts, max(kth, floors[node]), np.inf

            for node, near, scores in scores_in_reach(anchors, points, wanted):
                out += [(anchor_ids[node], ids[near[i]], int(scores[i])) for i in first(ids[near], scores, positives)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    def near_misses(frame: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(frame) and len(asking):
            points, anchors = exact(np.stack(frame["values"]), np.stack(asking["values"]))
            ids, labels = frame["vec_id"].to_numpy(), frame["label"].to_numpy()
            anchor_ids, anchor_labels, found = (asking[x].to_numpy() for x in ("vec_id", "label", "positives"))
            floors, tops = asking["floor"].to_numpy(), asking["top"].to_numpy()
            wanted = lambda node, low: (labels != anchor_labels[node], floors[node], tops[node])
            for node, near, scores in scores_in_reach(anchors, points, wanted):
                for positive in found[node]:
                    score = positive["positive_score"]
                    fits = np.flatnonzero((least_percent * score <= 100 * scores) & (scores <= score))
                    out += [(anchor_ids[node], positive["positive_id"], score, ids[near[i]], int(scores[i]))
                            for i in fits[first(ids[near[fits]], scores[fits], negatives)]]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    kept = lambda found: found.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= positives).drop("_rank")
    # An anchor's own cell comes first: the scores found there are the least that others must reach.
    at_home = cells.queries.withColumns({"floor": F.lit(float("-inf")), "cells": F.array("cell")})
    home = stored(kept(cells.meeting(at_home).applyInPandas(best_positives, POSITIVE)), "positives-nearby")
    kth = (home.groupBy("anchor_id").agg(F.min("positive_score").alias("least"), F.count(F.lit(1)).alias("n"))
           .select(F.col("anchor_id").alias("vec_id"), F.when(F.col("n") >= positives, F.col("least")).alias("floor")))
    asking = cells.queries.join(kth, "vec_id", "left").withColumns({
        "floor": F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))), "top": F.lit(float("inf"))})
    asking = stored(cells.reached(asking).withColumn("cells", F.array_remove("cells", F.col("cell"))), "anchors")
    others = cells.meeting(asking).applyInPandas(best_positives, POSITIVE)
    chosen = (kept(home.union(others)).groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"),  # at most ``positives``
                   (F.min("positive_score") * least_percent / 100).alias("floor"),
                   F.max("positive_score").cast("double").alias("top")))
    searching = stored(cells.reached(cells.queries.join(chosen, "vec_id")), "anchors-with-positives")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (cells.meeting(searching).applyInPandas(near_misses, NEGATIVE)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
