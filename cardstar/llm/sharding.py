"""Global random order for a corpus: a two-pass external shuffle.

Pass one scatters the rows into buckets by a seeded hash, each small enough for one
task's memory. Pass two puts every bucket into random order (Fisher-Yates) and writes
it. Read one after the other the buckets are a uniform random order of the whole
corpus, and equal stretches of that order are the shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstar.llm.tables import free_name, stored

BUCKET_BYTES = 16 << 20
TASK_BUCKETS = 8
# With fewer buckets a small corpus would keep only a few tasks busy.
LEAST_BUCKETS = 64


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one for its separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 20240301, text: str = "text",
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` in random order, dealt into ``shards`` whose row counts differ by one at most.

    Adds ``shard`` and ``slot`` (the place in the shard, from 0 without gaps); input
    columns of these names are replaced. A hash of the whole row chooses the bucket, so rows that
    share a key are spread. The same rows and seed give the same order, however the rows are
    stored. Null keys and texts are rows like any other; an empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    rows, total = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(text_bytes(text)), F.lit(0))).first()
    buckets = max(LEAST_BUCKETS, math.ceil(total / bucket_bytes))
    bucket, row, at, of, offset, order = (free_name(docs, x) for x in ("_bucket", "_row", "_at", "_of", "_offset", "_order"))
    scattered = (docs.withColumn(row, F.xxhash64(F.lit(seed), *[F.col(f"`{x}`") for x in docs.columns]))
                 .withColumn(bucket, F.pmod(row, F.lit(buckets))))
    # Where each bucket begins in the whole order takes the rows' hashes only.
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = scattered.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).select(
        F.col(bucket).alias("bucket"), "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def fisher_yates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, n, offset in frame.itertuples(index=False):
                order = np.arange(n, dtype=np.int32)
                np.random.default_rng([seed, number]).shuffle(order)
                yield pd.DataFrame({"bucket": [number], "offset": [offset], "order": [order]})

    orders = stored(sizes.mapInPandas(fisher_yates, "bucket long, offset long, order array<int>"), "bucket-orders").select(
        F.col("bucket").alias(of), F.col("offset").alias(offset), F.col("order").alias(order))
    # Texts stay where the first pass put them: each row looks its new place up by its place among the bucket's hashes.
    tasks = max(LEAST_BUCKETS, math.ceil(buckets / TASK_BUCKETS))
    placed = scattered.repartition(tasks, bucket).withColumn(at, F.row_number().over(Window.partitionBy(bucket).orderBy(row)) - 1)
    return (placed.join(orders, F.col(bucket) == F.col(of))
            .withColumn(at, F.col(offset) + F.get(order, F.col(at)))
            .withColumn("shard", F.expr(f"`{at}` * {shards} div {max(rows, 1)}").cast("int"))
            .withColumn("slot", F.expr(f"`{at}` - (shard * {rows}L + {shards - 1}) div {shards}"))
            .drop(bucket, row, at, of, offset, order))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when the corpus is shuffled into eight shards of equal
    row counts, with a checksum to compare with the stored text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return shuffled_shards(docs).select(
        "doc_id", text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
