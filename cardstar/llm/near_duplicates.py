"""Near-duplicate documents by SimHash, compared bit-sliced.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's
word shingles. Texts are linked when their fingerprints differ in few bits. Fingerprints
that close agree on whole blocks of bits, so only those that share blocks are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.llm.tables import stored

SEED = 42
# Fingerprints of one group that are compared at once; larger groups are compared part by part.
PART = 1024


def text_fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text over ASCII-lower-cased ``words``-word shingles, repeats included."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, text: str = "text") -> DataFrame:
    """doc_id and the fingerprint of each whole text; 0 for texts without words and nulls."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", of(F.col(text)).alias("fingerprint"))


def block_masks(distance: int) -> list[int]:
    """Masks of which at least one covers only equal bits of any two fingerprints within
    ``distance``: of distance + 2 blocks, two at least are untouched."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def within(planes: np.ndarray, queries: np.ndarray, distance: int) -> np.ndarray:
    """Which of the fingerprints, stored as 64 bit planes, are within ``distance`` of each query.

    planes: 64 rows of words; bit i of a row belongs to fingerprint i. A carry-save counter
    of a few planes adds up the differing bits of 64 fingerprints with each operation.
    Words in which no fingerprint can still be near any query are left out from then on.
    """
    live = np.arange(planes.shape[1])
    depth = distance.bit_length()
    counters = [np.zeros((len(queries), len(live)), np.uint64) for _ in range(depth)]
    over = np.zeros((len(queries), len(live)), np.uint64)
    for bit in range(64):
        asked = np.where(queries >> np.uint64(bit) & np.uint64(1), ~np.uint64(0), np.uint64(0))
        carry = planes[bit, live] ^ asked[:, None]
        for k in range(depth):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            # Counts above the distance that still fit the counters are over as well.
            above, equal = np.zeros_like(over), ~np.zeros_like(over)
            for k in reversed(range(depth)):
                if distance >> k & 1:
                    equal &= counters[k]
                else:
                    above |= equal & counters[k]
                    equal &= ~counters[k]
            over |= above
            keep = (over != ~np.uint64(0)).any(axis=0)
            if not keep.all():
                live, over = live[keep], over[:, keep]
                counters = [c[:, keep] for c in counters]
    near = np.zeros((len(queries), planes.shape[1]), np.uint64)
    near[:, live] = ~over
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little").astype(bool)


def linked_groups(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of the first one that it reaches over near ones."""
    n = len(prints)
    bits = np.unpackbits(np.ascontiguousarray(prints).view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    root = np.full(n, -1)
    for first in range(n):
        if root[first] >= 0:
            continue
        root[first] = first
        frontier = np.array([first])
        while len(frontier):
            found = np.zeros(n, bool)
            for start in range(0, len(frontier), 256):
                found |= within(planes, prints[frontier[start:start + 256]], distance)[:, :n].any(axis=0)
            frontier = np.flatnonzero(found & (root < 0))
            root[frontier] = first
    return root


def near_links(classes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance``; a is the smaller node.

    classes: distinct ``fingerprint`` with its ``node``. A group gets links to its first
    member in place of all its pairs, which connect the same fingerprints.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
                      for i, m in enumerate(block_masks(distance))])
    keyed = classes.select("node", "fingerprint", F.inline(masks))
    large = stored(keyed.groupBy("table", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PART),
                   "large-groups")
    parts = F.coalesce(F.ceil(F.col("n") / PART), F.lit(1))
    dealt = (keyed.join(large, ["table", "part"], "left")
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .where((parts == 1) | (F.col("own") != F.col("other")))
             .groupBy("table", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("prints"))
             .where(F.size("nodes") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def link(nodes: pd.Series, prints: pd.Series) -> pd.Series:
        out = []
        for ids, values in zip(nodes, prints):
            order = np.argsort(ids, kind="stable")
            ids = np.asarray(ids)[order]
            root = linked_groups(np.asarray(values)[order].view(np.uint64), distance)
            out.append([{"a": int(ids[r]), "b": int(ids[i])} for i, r in enumerate(root) if r != i])
        return pd.Series(out)

    return dealt.select(F.inline(link("nodes", "prints"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """node and the smallest node that it reaches over ``links`` (a, b).

    Each round every node takes the smallest label around it, then that label's own label,
    so the rounds grow with the logarithm of the longest path.
    """
    links = stored(links, "links")
    both = stored(links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
                  .distinct(), "links-both-ways")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")), "labels")
    total = F.sum(F.col("label").cast("decimal(38,0)"))
    before = labels.agg(total).first()[0]
    while before is not None:
        spread = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                  .agg(F.min("label").alias("near")))
        jump = labels.select(F.col("node").alias("near"), "label")
        labels = stored(stored(spread, "spread").join(jump, "near").select("node", "label"), "labels")
        after = labels.agg(total).first()[0]
        if after == before:
            break
        before = after
    return labels


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, text: str = "text") -> DataFrame:
    """doc_id, fingerprint (a long) and component_id, the smallest doc_id that links reach.

    Every document appears, also with a null or empty text: these share fingerprint zero and
    so one component. Equal texts always share one. Rows that repeat a doc_id stay rows.
    """
    prints = stored(fingerprints(docs, words, text), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    reached = components(near_links(classes, distance))
    named = stored(classes.join(reached, "node", "left")
                   .select("fingerprint", F.coalesce("label", "node").alias("component_id")), "named-classes")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    found = near_duplicates(docs, words, distance)
    extra = stored(found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_extra")),
                   "near-duplicates")
    return docs.join(extra, docs["doc_id"] == extra["_extra"], "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the corpus: 64-bit fingerprints of three-word shingles,
    linked at three or fewer differing bits."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
