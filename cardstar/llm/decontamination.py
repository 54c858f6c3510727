"""Benchmark decontamination: short test items found inside long documents.

Containment, the share of an item's word shingles that a document holds, needs no similar
lengths. Each item is known by its smallest shingle hashes (a bottom-k MinHash sketch). Items
are partitioned by size, and k is set for each partition so large that a document with enough
of the item's shingles must hold one of the sketch. The exact shingles then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.llm.tables import stored

WORDS = 5
CONTAINMENT = 0.8
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF"
            r"\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]")


def normal_words(text: str | Column) -> Column:
    """Lower-case runs of letters and digits."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def spaced_words(text: str) -> Column:
    """Normal words; in scripts without spaces each character is one."""
    return normal_words(F.regexp_replace(text, UNSPACED, " $0 "))


def shingle_starts(words: Column, length: int) -> Column:
    """Positions at which a shingle begins: one for fewer words than a shingle, none for no words."""
    return (F.when(F.size(words) == 0, F.array().cast("array<int>"))
            .otherwise(F.sequence(F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(1)))))


def shingle_hashes(words: Column, length: int = WORDS) -> Column:
    """``words`` must be a stored column, not an expression: each shingle looks it up again."""
    return F.transform(shingle_starts(words, length),
                       lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(length)]))


def shingle_texts(words: Column, length: int = WORDS) -> Column:
    return F.array_distinct(F.transform(shingle_starts(words, length),
                                        lambda i: F.array_join(F.slice(words, i, length), " ")))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """item_id and hash: the smallest shingle hashes of each item.

    A partition holds the sizes from a power of two to the next. A document that holds the
    wanted share of an item misses at most (1 - containment) of its shingles, so one hash
    more than that, for the partition's largest size, can't all be missing.
    """
    hashes = F.array_sort(F.array_distinct(shingle_hashes(F.col("words"))))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    return (items.select("item_id", spaced_words("text").alias("words")).select("item_id", hashes.alias("hashes"))
            .where(F.size("hashes") > 0)
            .select("item_id", F.explode(F.slice("hashes", 1, (F.floor((1 - containment) * largest) + 1).cast("int")))
                    .alias("hash")))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, item_id and containment for each document that holds enough of an item.

    Texts are compared whole, as lower-case words without punctuation; in scripts without
    spaces each character is a word. Null and wordless texts
    match nothing. An item of fewer words than a shingle is one shingle of its own length, found
    wherever these words follow each other. Repeated rows count once.
    """
    sketches = stored(item_sketches(items, containment), "item-sketches")
    # Documents are also cut into shorter shingles where there are items of that length: four lengths at most.
    size = F.size(spaced_words("text"))
    lengths = [WORDS, *sorted(n for n, in items.where(size.between(1, WORDS - 1)).select(size).distinct().collect())]
    every = lambda shingles: F.concat(*[shingles(F.col("words"), n) for n in lengths])
    words = docs.select("doc_id", spaced_words("text").alias("words"))
    candidates = stored(words.select("doc_id", F.explode(every(shingle_hashes)).alias("hash"))
                        .join(sketches, "hash").select("doc_id", "item_id").distinct(), "candidates")

    item_shingles = stored(
        items.select("item_id", spaced_words("text").alias("words"))
        .select("item_id", shingle_texts(F.col("words")).alias("shingles")).distinct()
        .select("item_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "item-shingles")
    suspects = docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")
    return (suspects.select("doc_id", spaced_words("text").alias("words"))
            .select("doc_id", F.explode(every(shingle_texts)).alias("shingle"))
            .join(item_shingles, "shingle")
            .groupBy("doc_id", "item_id", "n").agg(F.count_distinct("shingle").alias("held"))
            .where(F.col("held") >= containment * F.col("n"))
            .join(candidates, ["doc_id", "item_id"], "left_semi")
            .select("doc_id", "item_id", (F.col("held") / F.col("n")).alias("containment")))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = stored(contained_items(docs, items).select(F.col("doc_id").alias("_leak")).distinct(), "leaks")
    return docs.join(found, docs["doc_id"] == found["_leak"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold 80% or more of a benchmark item's five-word shingles."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
