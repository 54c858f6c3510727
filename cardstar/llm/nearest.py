"""Exact nearest vectors by inner product: a KD-tree for each shard.

The upper levels of one tree cut the vectors into shards. A shard's own tree splits at the median
of its widest dimension and keeps a tight box around the vectors of each node; the box bounds
their product with a query. A search opens the most promising box first and stops when no box
can beat the query's kth score. Queries first search the cell they lie in; the kth score found
there goes with them to those other cells whose boxes can beat it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstar.llm.cells import exact, into_cells
from cardstar.llm.tables import stored

LEAF = 256
FOUND = "query_id long, vec_id long, score long"


class Tree:
    """Nodes as arrays: box corners, children (-1 for leaves) and the range of rows in ``order``."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        low, high, children, spans = [], [], [], []
        todo = [(0, len(vectors), -1, 0)]
        while todo:
            start, end, parent, side = todo.pop()
            rows = vectors[self.order[start:end]]
            node = len(low)
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            children.append([-1, -1])
            spans.append((start, end))
            if parent >= 0:
                children[parent][side] = node
            width = high[-1] - low[-1]
            if end - start > LEAF and width.max() > 0:  # equal vectors stay in one leaf
                middle = (end - start) // 2
                self.order[start:end] = self.order[start:end][np.argpartition(rows[:, width.argmax()], middle)]
                todo += [(start, start + middle, node, 0), (start + middle, end, node, 1)]
        self.low, self.high, self.children, self.spans = np.array(low), np.array(high), children, spans


def search(tree: Tree, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           least: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of the k best of these vectors for each query, ties to smaller ids.

    least: the score that a result must reach; lower ones may be left out.
    """
    # A box's largest product: the upper corner where the query is positive, else the lower one.
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    out = []
    for query, own, bound, floor in zip(queries, query_ids, bounds, least):
        best: list[tuple[int, int]] = []  # the worst of the best comes first
        boxes = [(-bound[0], 0)]
        while boxes and -boxes[0][0] >= floor:
            node = heapq.heappop(boxes)[1]
            if tree.children[node][0] >= 0:
                for child in tree.children[node]:
                    if bound[child] >= floor:
                        heapq.heappush(boxes, (-bound[child], child))
                continue
            rows = tree.order[slice(*tree.spans[node])]
            scores = vectors[rows] @ query
            good = np.flatnonzero((scores >= floor) & (ids[rows] != own))
            good = good[np.lexsort((ids[rows[good]], -scores[good]))][:k]
            best = heapq.nlargest(k, best + [(int(scores[i]), -int(ids[rows[i]])) for i in good])
            if len(best) == k:
                floor = max(floor, best[-1][0])
        out += [(int(own), -i, s) for s, i in best]
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, **sizes: int) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` highest products of each query with any other row.

    vectors: vec_id and ``values``, an array of longs. Ties go to the smaller vec_id. Only
    vectors of equal length are compared; a query with fewer than k others gets all of them.
    Rows of a query's own vec_id are never its results. sizes: as for ``into_cells``.
    """
    cells = into_cells(vectors.select("vec_id", "values"), is_query, **sizes)

    def best_here(frame: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(frame) and len(asking):
            points, wanted = exact(np.stack(frame["values"]), np.stack(asking["values"]))
            found = search(Tree(points), frame["vec_id"].to_numpy(), points, wanted, asking["vec_id"].to_numpy(),
                           asking["floor"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    at_home = cells.queries.withColumns({"floor": F.lit(float("-inf")), "cells": F.array("cell")})
    home = stored(ranked(cells.meeting(at_home).applyInPandas(best_here, FOUND)).drop("rank"), "found-at-home")
    kth = (home.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
           .select(F.col("query_id").alias("vec_id"), F.when(F.col("n") >= k, F.col("least").cast("double")).alias("floor")))
    asking = cells.queries.join(kth, "vec_id", "left").withColumns({
        "floor": F.coalesce("floor", F.lit(float("-inf"))), "top": F.lit(float("inf"))})
    asking = stored(cells.reached(asking).withColumn("cells", F.array_remove("cells", F.col("cell"))), "queries")
    return ranked(home.union(cells.meeting(asking).applyInPandas(best_here, FOUND))).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, *others: str, scale: int = 256) -> DataFrame:
    """vec_id, the ``others`` and ``values``: each component times ``scale``, rounded down. Vectors that
    are null or hold a null or non-finite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.forall("embedding", finite) & (F.size("embedding") > 0)).select(
        "vec_id", *others, values.alias("values"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every 50th vector by inner product, over all vectors."""
    return top_products(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")), F.col("vec_id") % 50 == 0)
