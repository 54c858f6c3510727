"""Licence scan: which licences the passages of a document state.

A document is cut into pieces at line breaks and sentence ends; a passage is any run of
successive pieces, so a sentence, a line, several paragraphs or the whole text. Passages are
compared with licence templates by the Dice coefficient over sets of word bigrams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardstar.llm.decontamination import normal_words, shingle_hashes
from cardstar.llm.license_texts import TEMPLATES

SIMILARITY = 0.8
# Parts of a template by hash, so that looking up a bigram reads a few only.
BUCKETS = 256
# After a line break, and between sentences.
PIECE_ENDS = r"(?<=\n)|(?<=[.!?][\"')\]]{0,3})(?=\s)|(?<=[。！？])"


def with_bigrams(df: DataFrame, text: str, name: str) -> DataFrame:
    return (df.withColumn("_words", normal_words(text))
            .withColumn(name, F.array_distinct(shingle_hashes(F.col("_words"), 2))).drop("_words"))


def bucket(value: Column) -> Column:
    return F.pmod(value, F.lit(BUCKETS)).cast("int")


def with_marks(df: DataFrame) -> DataFrame:
    """``df`` with ``marks``: for each bigram of the text, in order, the pieces of its two words, the piece
    where the same bigram began the time before (-1: nowhere), whether it comes again, and whether the
    template has it."""
    listed = (df.withColumn("_lists", F.transform("pieces", normal_words))
              .withColumn("_words", F.flatten("_lists"))
              .withColumn("_at", F.flatten(F.transform("_lists", lambda words, at: F.array_repeat(at, F.size(words)))))
              .withColumn("_hashes", shingle_hashes(F.col("_words"), 2)))
    sorted_by_hash = F.array_sort(F.transform("_hashes", lambda x, i: F.struct(
        x.alias("hash"), i.alias("i"), F.get("_at", i).alias("first"),
        F.coalesce(F.get("_at", i + 1), F.get("_at", i)).alias("last"))))

    def mark(x: Column, i: Column) -> Column:
        before, after = F.get("_sorted", i - 1), F.get("_sorted", i + 1)
        return F.struct(x["i"].alias("i"), x["first"].alias("first"), x["last"].alias("last"),
                        F.when(before["hash"] == x["hash"], before["first"]).otherwise(-1).alias("before"),
                        F.coalesce(after["hash"] == x["hash"], F.lit(False)).alias("again"),
                        F.array_contains(F.get("buckets", bucket(x["hash"])), x["hash"]).alias("held"))

    return (listed.withColumn("_sorted", sorted_by_hash)
            .withColumn("marks", F.array_sort(F.transform("_sorted", mark)))
            .drop("_lists", "_words", "_at", "_hashes", "_sorted"))


def run_starts(similarity: float) -> Column:
    """Pieces with which a nearest passage can begin: piece, and the place of its first bigram.

    A passage gets nearer without a first piece that has too few bigrams of the template for those that
    leave with it, and no less near with a piece before it that has nothing else.
    """
    def ended(piece: Column) -> Column:
        begins = ~piece["joined"] & (piece["held"] > 0) & (
            2 * piece["held"] >= similarity * (piece["held"] + piece["other"]) - 1e-9)
        return F.when(begins, F.array_append(piece["found"], F.struct(piece["first"].alias("first"), piece["at"].alias("at")))
                      ).otherwise(piece["found"])

    def next_mark(piece: Column, x: Column) -> Column:
        same, held = x["first"] == piece["first"], x["held"].cast("int")
        other = (~x["held"] & ~x["again"]).cast("int")
        return F.struct(
            x["first"].alias("first"), F.when(same, piece["at"]).otherwise(x["i"]).alias("at"),
            F.when(same, piece["held"] + held).otherwise(held).alias("held"),
            F.when(same, piece["other"] + other).otherwise(other).alias("other"),
            F.when(same, piece["full"] & x["held"]).otherwise(x["held"]).alias("full"),
            F.when(same, piece["joined"]).otherwise(piece["full"]).alias("joined"),
            F.when(same, piece["found"]).otherwise(ended(piece)).alias("found"))

    none = F.struct(F.lit(-1).alias("first"), F.lit(0).alias("at"), F.lit(0).alias("held"), F.lit(0).alias("other"),
                    F.lit(False).alias("full"), F.lit(False).alias("joined"),
                    F.array().cast("array<struct<first:int,at:int>>").alias("found"))
    return F.aggregate("marks", none, next_mark, ended)


def nearest_run(start: Column) -> Column:
    """Of the runs that begin with a piece the one nearest to the template: similarity, last and first piece.

    A bigram counts where it occurs in the run for the first time, so one pass gives the sets of all runs.
    """
    def ended(run: Column) -> Column:
        similarity = 2 * run["held"] / (run["size"] + F.size("template"))
        return F.greatest(run["best"], F.struct(similarity.alias("similarity"), (-run["last"]).alias("end")))

    def longer(run: Column, x: Column) -> Column:
        return F.struct(x["last"].alias("last"), (run["size"] + 1).alias("size"),
                        (run["held"] + x["held"].cast("int")).alias("held"),
                        F.when(x["last"] == run["last"], run["best"]).otherwise(ended(run)).alias("best"))

    none = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("size"), F.lit(0).alias("held"),
                    F.struct(F.lit(0.0).alias("similarity"), F.lit(0).alias("end")).alias("best"))
    own = F.filter(F.slice("marks", start["at"] + 1, F.size("marks")), lambda x: x["before"] < start["first"])
    return F.aggregate(own, none, longer, lambda run: F.struct(
        ended(run)["similarity"].alias("similarity"), (-ended(run)["end"]).alias("last"), start["first"].alias("first")))


def near_passages(docs: DataFrame, similarity: float, templates: list[tuple[str, str]]) -> DataFrame:
    """Passages near a template; of those that end alike only the nearest."""
    # Templates are part of the library or an argument, so their number is known and small.
    known = F.broadcast(with_bigrams(docs.sparkSession.createDataFrame(templates, "license string, wording string"),
                                     "wording", "template").drop("wording")
                        .withColumn("buckets", F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: F.filter(
                            "template", lambda x: bucket(x) == i)))
                        .withColumn("least", F.size("template") * (similarity / (2 - similarity)) - 1e-9))
    # A text that holds a near passage holds at least that many of the template's bigrams.
    suspects = (with_bigrams(docs.where(F.col("text").isNotNull()).select("doc_id", "text"), "text", "own")
                .join(known, (F.size("own") >= F.col("least"))
                      & (F.size(F.array_intersect("own", "template")) >= F.col("least"))).drop("own"))
    runs = (with_marks(suspects.withColumn("pieces", F.split("text", PIECE_ENDS)))
            .withColumn("runs", F.filter(F.transform(run_starts(similarity), nearest_run),
                                         lambda x: x["similarity"] >= similarity)))
    return (runs.withColumn("run", F.explode(F.filter("runs", lambda x: ~F.exists("runs", lambda y: (
                (y["last"] == x["last"]) & ((y["similarity"] > x["similarity"])
                                            | (y["similarity"] == x["similarity"]) & (y["first"] > x["first"])))))))
            .select("doc_id", F.xxhash64("text").alias("version"), "license", "run.*",
                    F.trim(F.array_join(F.slice("pieces", F.col("run.first") + 1,
                                                F.col("run.last") - F.col("run.first") + 1), ""),
                           F.lit(" \t\r\n")).alias("passage")))


def license_mentions(docs: DataFrame, similarity: float = SIMILARITY,
                     templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """doc_id, license, similarity and passage: the passage nearest to each licence stated.

    Of equally near passages the first by code point is given. Documents without a licence,
    with a null or an empty text have no row. Rows that repeat a doc_id count as one document.
    Templates need two words at least.
    """
    # Versions of one licence are alike, so a piece counts for the nearest only, and a passage needs half of its pieces.
    nearest = F.min(F.struct(-F.col("similarity"), "license")).over(Window.partitionBy("doc_id", "version", "piece"))
    return (near_passages(docs, similarity, templates)
            .withColumn("piece", F.explode(F.sequence("first", "last")))
            .withColumn("own", (nearest["license"] == F.col("license")).cast("int"))
            .groupBy("doc_id", "version", "license", "first", "last", "similarity", "passage").agg(F.avg("own").alias("own"))
            .where(F.col("own") >= 0.5)
            .groupBy("doc_id", "license")
            .agg(F.min(F.struct((-F.col("similarity")).alias("away"), "passage")).alias("best"))
            .select("doc_id", "license", (-F.col("best.away")).alias("similarity"), "best.passage"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated anywhere in the corpus, by document."""
    return license_mentions(spark.read.parquet(f"{folder}/documents.parquet"))
