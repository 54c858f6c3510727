"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities and rates of a whole text: terms of a lexicon, those near
second-person words, capitals, punctuation and obfuscated words. The lexicon is a stated list
of insults and the beginnings of words that mark toxic texts among labelled ones, so it follows
the languages of the corpus. Isotonic regression turns the trees' output into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.llm.tables import free_name, stored

INSULTS = frozenset("""clown crap damn disgusting dumb fool freak garbage hate idiot idiotic imbecile jerk loser moron
moronic pathetic scum shut stupid sucks trash ugly useless vermin worthless arschloch dumm dummkopf idiotisch trottel
connard débile imbécile nul salaud basura estúpido estúpida idiota imbécil tonto""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous tú ti usted "
                          "ustedes vosotros".split())
# Digits and signs that stand in for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"(?<!\S)[^\W\d_]+[0-9@$!*]+[^\W\d_]+(?!\S)")
PUNCTUATION = re.compile(r"[^\w\s]")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
NEAR = 5
SHORTEST, LONGEST = 4, 8
FEATURES = ["insults", "distinct_insults", "insults_near_you", "second_person", "marked", "distinct_marked", "evidence",
            "strongest", "capitals", "shouted", "exclamations", "punctuation", "disguised", "log_words", "word_length"]


def stems(word: str) -> list[str]:
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)]


def text_features(text: str | None, odds: dict[str, float]) -> list[float]:
    """The values of FEATURES for a whole text; all zero without words. odds: log odds by stem."""
    text = text or ""
    order = WORD.findall(text.lower())
    if not order:
        return [0.0] * len(FEATURES)
    counts, words, letters = Counter(order), len(order), sum(map(len, order))
    disguised = DISGUISED.findall(text)
    hidden = sum(x.lower().translate(DISGUISES) in INSULTS for x in disguised)
    insults = sum(counts[w] for w in INSULTS & counts.keys())
    you = sum(counts[w] for w in SECOND_PERSON & counts.keys())
    near = 0
    if insults and you:
        near = sum(not SECOND_PERSON.isdisjoint(order[max(i - NEAR, 0):i + NEAR + 1])
                   for i, w in enumerate(order) if w in INSULTS)
    marked, found = 0, []
    for word, n in counts.items():
        if word[:SHORTEST] in odds and (most := max(odds.get(s, 0.0) for s in stems(word))) > 0:
            marked += n
            found.append(most)
    capitals = [len(x) for x in CAPITALS.findall(text)]
    return [float(x) for x in (
        (insults + hidden) / words, len(INSULTS & counts.keys()) + hidden, near / words, you / words, marked / words,
        len(found), sum(found), max(found, default=0), sum(capitals) / letters, sum(x > 2 for x in capitals) / words,
        text.count("!") / words, len(PUNCTUATION.findall(text)) / words, len(disguised) / words, math.log1p(words),
        letters / words)]


def log_odds(toxic: float, clean: float, prior: float) -> float:
    """How much a stem speaks for toxicity, from the texts that hold it; 0 unless it clearly does."""
    odds = math.log((toxic + 0.5) / (clean + 0.5) / prior)
    return odds if toxic >= 3 and odds > 1.5 else 0.0


def odds_table(counts: dict[str, tuple[int, int]], prior: float, toxic: int = 0, clean: int = 0) -> dict[str, float]:
    """Log odds by stem when ``toxic`` and ``clean`` texts that hold it are left out. The shortest
    beginnings are always there, so that a look at them tells whether longer ones can be."""
    table = {s: log_odds(bad - toxic, max(good - clean, 0), prior) for s, (bad, good) in counts.items()}
    return {s[:SHORTEST]: 0.0 for s in table} | table


@dataclass
class ToxicityModel:
    odds: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def scored(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """``docs`` with a column ``name``, the probability that a text is toxic.

        It depends on the text alone; null and empty texts are texts without words. A column called
        ``name`` is replaced, all others stay. A model
        fitted to labels of one kind only, or none, gives every text the share of toxic ones.
        """
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.share))
        odds = docs.sparkSession.sparkContext.broadcast(self.odds)

        @F.pandas_udf("array<double>")
        def dense(texts: pd.Series) -> pd.Series:
            return pd.Series([text_features(t, odds.value) for t in texts])

        # The trees leave a margin in their raw output, which the calibration reads.
        features, raw, margin, out = (free_name(docs, x) for x in ("_features", "_raw", "_margin", "_score"))
        trees = (self.trees.copy().setFeaturesCol(features).setRawPredictionCol(raw).setProbabilityCol("")
                 .setPredictionCol(""))
        margins = (trees.transform(docs.withColumn(features, array_to_vector(dense(F.col(text)))))
                   .withColumn(margin, vector_to_array(raw)[1]))
        return (self.calibration.copy().setFeaturesCol(margin).setPredictionCol(out).transform(margins)
                .withColumn(name, F.col(out)).drop(features, raw, margin, out))


def fit(docs: DataFrame, labels: DataFrame, learnable: Column, sample_rows: int = 10_000, trees: int = 30) -> ToxicityModel:
    """Fit on labelled documents.

    learnable: which labels may be learnt from. Of these about ``sample_rows`` are used, chosen
    by a hash of doc_id; that bounds the fit, not what is scored. A third of them is kept from
    the trees and calibrates their output. Repeated labels count once, the toxic one first.
    """
    known = (labels.where(learnable & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic")))
    share = min(1.0, sample_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]), "labelled-texts")
    rows, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    if toxic < 2 or rows - toxic < 2:
        return ToxicityModel({}, None, None, toxic / rows if rows else 0.0)

    @F.pandas_udf("array<string>")
    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([list({s for w in set(WORD.findall((t or "").lower())) for s in stems(w)}) for t in texts])

    prior = (toxic + 0.5) / (rows - toxic + 0.5)
    clean = F.count(F.lit(1)) - F.sum("toxic")
    clear = F.log((F.col("bad") + 0.5) / (F.greatest(F.col("good") - 1, F.lit(0)) + 0.5) / prior) > 1.5
    counts = {r["stem"]: (r["bad"], r["good"]) for r in
              sample.select("toxic", F.explode(held("text")).alias("stem")).groupBy("stem")
              .agg(F.sum("toxic").alias("bad"), clean.alias("good")).where((F.col("bad") >= 3) & clear).collect()}
    # A text's own label is left out of the counts behind its features, as for new texts.
    tables = docs.sparkSession.sparkContext.broadcast(
        {1.0: odds_table(counts, prior, toxic=1), 0.0: odds_table(counts, prior, clean=1)})

    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series, labels: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, tables.value[label]) for t, label in zip(texts, labels)])

    known_features = stored(sample.select("toxic", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)).alias("fold"),
                                          dense("text", "toxic").alias("values")), "labelled-features")
    ready = known_features.select("toxic", "fold", array_to_vector("values").alias("features"))
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=3, stepSize=0.2, seed=7).fit(ready.where("fold != 0"))
    margins = model.transform(ready.where("fold = 0")).select("toxic", vector_to_array("rawPrediction")[1].alias("margin"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="margin").fit(margins)
    return ToxicityModel(odds_table(counts, prior), model, calibration, toxic / rows)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents by checksum, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def corpus_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"),
               ~held_out())


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are more likely clean than toxic."""
    name = free_name(docs, "_toxicity")
    return model.scored(docs, name=name).where(F.col(name) < 0.5).drop(name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a model that four fifths of the labels teach."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return corpus_model(spark, folder).scored(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
