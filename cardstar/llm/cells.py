"""Cells of near vectors, so that a query only meets vectors whose products can matter.

The upper levels of a KD-tree, built on a bounded sample, cut the space into cells. The tight box
around all vectors of a cell bounds their products with any query. Large cells are dealt into
parts, so that no group grows with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstar.llm.tables import stored

SAMPLE_ROWS = 16_384
MOST_CELLS = 1024
PART_ROWS = 8192
BLOCK_QUERIES = 512
KEY = ["dims", "cell", "part", "block"]


def exact(vectors: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """The arrays as doubles, which multiply fast, if all products and sums stay exact; else as they are."""
    most = max((int(np.abs(x).max(initial=0)) for x in (vectors, *others)), default=0)
    kind = np.float64 if most ** 2 * vectors.shape[1] < 2 ** 53 else vectors.dtype
    return [x.astype(kind) for x in (vectors, *others)]


def padded(values: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones filled with zeros, which add nothing to a product."""
    out = np.zeros((len(values), width))
    for row, value in zip(out, values):
        row[:len(value)] = value
    return out


def median_splits(points: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of each split, the two below split i being 2i+1 and 2i+2."""
    dimension, value = np.zeros(2 ** levels - 1, int), np.zeros(2 ** levels - 1)
    held = {0: points}
    for node in range(len(value)):
        rows = held.pop(node)
        if len(rows):
            dimension[node] = np.ptp(rows, axis=0).argmax()
            value[node] = np.median(rows[:, dimension[node]])
        above = rows[:, dimension[node]] > value[node]
        held[2 * node + 1], held[2 * node + 2] = rows[~above], rows[above]
    return dimension, value


def products(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest product of each query with any point of each box."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


@dataclass
class Cells:
    """Vectors dealt into cells and parts.

    vectors: the given columns with dims, cell and part. queries: those that ask, with a block that near ones share.
    sizes: each cell's number of parts. low, high: the corners of the boxes of the cells in ``numbers``.
    """

    vectors: DataFrame
    queries: DataFrame
    sizes: DataFrame
    width: int
    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def reached(self, queries: DataFrame) -> DataFrame:
        """``queries`` with ``cells``: the other cells that can hold products from ``floor`` to ``top``."""
        width, numbers, low, high = self.width, self.numbers, self.low, self.high

        @F.pandas_udf("array<int>")
        def cells(values: pd.Series, floor: pd.Series, top: pd.Series) -> pd.Series:
            least, most = products(padded(values, width), low, high)
            slack = 1 + 1e-9 * np.maximum(np.abs(least), np.abs(most))  # sums of doubles are rounded
            wanted = (most + slack >= floor.to_numpy()[:, None]) & (least - slack <= top.to_numpy()[:, None])
            return pd.Series([numbers[x] for x in wanted])

        return queries.withColumn("cells", cells("values", "floor", "top"))

    def meeting(self, queries: DataFrame):
        """The vectors of one part with one block of the queries whose ``cells`` hold it, as groups for ``applyInPandas``."""
        sent = (queries.drop("cell", "part").withColumn("cell", F.explode("cells")).drop("cells")
                .join(F.broadcast(self.sizes), "cell")
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
        pairs = sent.select(*[F.col(x).alias(x) for x in KEY]).distinct()  # aliases keep the two sides' columns apart
        met = self.vectors.join(pairs, ["dims", "cell", "part"])
        return met.groupBy(*KEY).cogroup(sent.groupBy(*KEY))


def into_cells(vectors: DataFrame, asks: Column, part_rows: int = PART_ROWS, block_queries: int = BLOCK_QUERIES) -> Cells:
    """Deal ``vectors`` (vec_id, ``values`` as an array of longs, and more) into cells; ``asks`` marks the queries."""
    spark = vectors.sparkSession
    vectors = stored(vectors.withColumns({"dims": F.size("values"), "asks": F.coalesce(asks, F.lit(False))}), "vectors")
    rows, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max("dims"), F.lit(1))).first()
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(1_000_000)) < share * 1_000_000)
    levels = max(0, math.floor(math.log2(min(MOST_CELLS, max(rows / part_rows, 1)))))
    dimension, value = median_splits(padded(sample.select("values").toPandas()["values"], width), levels)

    @F.pandas_udf("int")
    def cell(values: pd.Series) -> pd.Series:
        points, node = padded(values, width), np.zeros(len(values), int)
        for _ in range(levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), dimension[node]] > value[node])
        return pd.Series(node - len(value))

    def boxes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list] = {}
        for frame in frames:
            points = padded(frame["values"], width)
            for number, at in frame.groupby("cell").indices.items():
                low, high = points[at].min(axis=0), points[at].max(axis=0)
                old = found.get(number, [low, high, 0, 0])
                found[number] = [np.minimum(old[0], low), np.maximum(old[1], high), old[2] + len(at),
                                 old[3] + int(frame["asks"].to_numpy()[at].sum())]
        yield pd.DataFrame([(k, *v) for k, v in found.items()], columns=["cell", "low", "high", "n", "asked"])

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(frame["cell"][0], np.stack(frame["low"]).min(axis=0), np.stack(frame["high"]).max(axis=0),
                              frame["n"].sum(), frame["asked"].sum())], columns=frame.columns)

    celled = stored(vectors.withColumn("cell", cell("values")), "cells")
    shape = "cell int, low array<double>, high array<double>, n long, asked long"
    found = (celled.select("values", "asks", "cell").mapInPandas(boxes, shape).groupBy("cell").applyInPandas(joined, shape)
             .toPandas().sort_values("cell"))  # at most MOST_CELLS rows
    found["parts"] = -(-found["n"] // part_rows)
    found["before"] = found["asked"].cumsum() - found["asked"]
    sizes = spark.createDataFrame([tuple(map(int, x)) for x in found[["cell", "parts", "before", "asked"]].to_numpy()],
                                  "cell int, parts int, before long, asked long")
    dealt = celled.join(F.broadcast(sizes), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    # Queries in the order of their cells, cut into blocks of about equal size.
    place = F.col("before") + F.col("asked") * F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    queries = dealt.where("asks").withColumn("block", F.floor(place / block_queries))
    unused = ["asks", "parts", "before", "asked"]
    corner = lambda x: np.stack(found[x]) if len(found) else np.zeros((0, width))
    return Cells(dealt.drop(*unused), stored(queries.drop(*unused), "queries"), sizes.select("cell", "parts"), width,
                 found["cell"].to_numpy(), corner("low"), corner("high"))
