"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Spans that keep to a strict format are always found. Generators of high recall propose further,
overlapping spans: numbers in other groupings and addresses written to escape harvesting.
Gradient-boosted trees judge these by their format and by the words around them. Each kind has
its own threshold, calibrated on examples that the trees did not learn from.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

AT = re.compile(r"@|[(\[{<]\s?at\s?[)\]}>]|\bat\b(?=\s[\w-]+\sdot\s)", re.I)
WRITTEN_DOMAIN = re.compile(r"\s?[A-Za-z0-9-]+(?:(?:\.|\s?[(\[{<]\s?dot\s?[)\]}>]\s?|\sdot\s)[A-Za-z0-9-]+)+", re.I)
NUMBERS = re.compile(r"[+(]{0,2}[0-9]+(?:[\s().,:/–\-\[\]]{1,3}[0-9]+)*")
GAPS = [re.compile(r"[,:/]\s?|\s{2,}"), re.compile(r"\s+")]
WORD = re.compile(r"[^\W\d_]+")
# Words that announce each kind, and those that announce numbers of other kinds.
HINTS = {
    "email": frozenset("mail email contact write correo courriel kontakt".split()),
    "ip": frozenset("ip address host server adresse dirección serveur".split()),
    "card": frozenset("card visa mastercard credit debit karte kreditkarte tarjeta carte".split()),
    "phone": frozenset("phone tel telephone call mobile cell fax telefon anruf handy teléfono móvil téléphone appel".split())}
OTHER_HINTS = frozenset("order invoice id no number ref version isbn total price page section item serial token build "
                        "bestellung rechnung pedido factura commande facture".split())
SPANS = "array<struct<kind:string,start:int,end:int,strict:boolean>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of card numbers."""
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in strict formats, from the left and without overlaps within a kind.

    Takes time in proportion to the text, however long its runs of letters or digits.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for run in DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            parts, start = run[0].split("."), run.start()
            for i in range(0, len(parts) - 3, 4):
                end = start + sum(map(len, parts[i:i + 4])) + 3
                if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in parts[i:i + 4]):
                    found.append(("ip", start, end))
                start = end + 1
    for run in CARD.finditer(text):
        if run.end() - run.start() >= 12:
            digits = digits_of(run[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *run.span()))
    found += [("phone", *run.span()) for run in PHONE.finditer(text) if 9 <= len(digits_of(run[0])) <= 15]
    return found


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that may be personal data, in any grouping; they overlap."""
    for sign in AT.finditer(text):
        domain = WRITTEN_DOMAIN.match(text, sign.end())
        head = text[max(0, sign.start() - 65):sign.start()]
        name = head.rstrip()
        start = sign.start() - len(head) + len(name.rstrip(LOCAL))
        if domain and len(head) - len(name) < 2 and name[-1:] in LOCAL:
            yield "email", start, domain.end()
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        pieces = {run.span()}
        for gap in GAPS:
            at = run.start()
            for cut in gap.finditer(run[0]):
                pieces.add((at, run.start() + cut.start()))
                at = run.start() + cut.end()
            pieces.add((at, run.end()))
        for start, end in sorted(pieces):
            if 7 <= end - start <= 50:
                groups = re.findall("[0-9]+", text[start:end])
                n = sum(map(len, groups))
                if len(groups) == 4 and max(map(len, groups)) <= 3:
                    yield "ip", start, end
                if 12 <= n <= 19:
                    yield "card", start, end
                if 7 <= n <= 15:
                    yield "phone", start, end


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """The format of a span and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 2]
    groups = re.findall("[0-9]+", span)
    digits, gaps = "".join(groups), re.findall("[^0-9]+", span)
    words = set(WORD.findall(before.lower()))
    last = re.split(r"[^A-Za-z]+", span)[-1]
    sizes = [len(x) for x in groups] or [0]
    return [float(x) for x in (
        *(kind == k for k in KINDS), len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        bool(digits) and luhn(digits), max(sizes) <= 3 and all(int(x) <= 255 for x in groups), span[0] == "+",
        span[:2] == "00", "(" in span, len(set(gaps)), max(map(len, gaps), default=0), len(set(digits)), "@" in span,
        len(last), before[-1:].isalnum(), before[-1:] in tuple("$€£#=\"-./,:"), after[:1].isalnum(),
        after[:1] in tuple("%$€£\"-/:"), len(words & HINTS[kind]), len(words & OTHER_HINTS))]


def written(rng: np.random.Generator, words: list[str]) -> tuple[str, str, str | None]:
    """A made-up value to learn from, after the word that announces it, if any. Its kind is None for look-alikes."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda options: options[rng.integers(len(options))]
    name = lambda: re.sub("[^A-Za-z]", "", pick(words))[:12] or "info"
    kind = pick([*KINDS, None, None, None])
    if kind == "email":
        at, dot = pick([(" (at) ", "."), ("[at]", "[dot]"), (" at ", " dot "), (" @ ", "."), ("(at)", "(dot)")])
        value = f"{name()}{at}{name()}{dot}{pick(['com', 'org', 'net', 'de', 'fr', 'es'])}"
    elif kind == "ip":
        value = pick(["[.]", " . ", ". "]).join(map(str, rng.integers(0, 256, 4)))
    elif kind == "card":
        body = pick("3456") + number(14)
        body += next(x for x in "0123456789" if luhn(body + x))
        value = pick([".", "/", "  ", " - ", "–"]).join(body[i:i + 4] for i in range(0, 16, 4))
    elif kind == "phone":
        value = pick([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}",
                      f"0{number(3)} {number(7)}", f"00{pick(['49', '33', '34', '1'])} {number(3)} {number(7)}",
                      f"0{number(3)}/{number(6)}", number(10)])
    else:
        grouped = pick([".", " ", "-"]).join(number(4) for _ in range(4))
        value = pick([number(int(rng.integers(7, 20))), grouped, f"20{number(2)}-0{rng.integers(1, 10)}-1{number(1)} 1{number(1)}:30",
                      f"{rng.integers(1, 999)},{number(3)},{number(3)}.{number(2)}", f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
                      f"19{number(2)}-20{number(2)}", f"{number(1)}, {number(2)}, {number(3)}, {number(2)}", f"{name()} @ {number(2)}"])
    own = HINTS[kind] if kind and (rng.random() < 0.7 or value.isdigit()) else OTHER_HINTS if not kind and rng.random() < 0.5 else None
    return pick(sorted(own)) + pick([" ", ": ", ". "]) if own else "", value, kind


def examples(text: str, seed: int, values: int = 8) -> list[dict]:
    """Features and labels of candidates: those of a text and those of values written into it.

    The text's own are private where their format is strict; of a value's candidates only the one that
    holds it whole is.
    """
    strict, out = set(strict_spans(text)), []
    for span in candidates(text):
        out.append({"values": features(text, *span), "private": float(span in strict)})
    rng, words = np.random.default_rng(seed), text.split()
    for _ in range(values if words else 0):
        hint, value, wanted = written(rng, words)
        at = int(rng.integers(len(words)))
        head = " ".join(words[max(0, at - 8):at])[-60:] + " " + hint
        whole, start, end = f"{head}{value} {' '.join(words[at:at + 5])[:40]}", len(head), len(head) + len(value)
        for span in candidates(whole):
            if span[1] < end and span[2] > start:
                out.append({"values": features(whole, *span), "private": float(span == (wanted, start, end))})
    return out


def tree_of(node) -> tuple | float:
    """A fitted tree as (feature, threshold, tree up to it, tree beyond it), or a leaf's value."""
    if not node.numDescendants():
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), tree_of(node.leftChild()), tree_of(node.rightChild())


def tree_values(tree: tuple | float, rows: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, tuple):
        return tree
    feature, threshold, low, high = tree
    return np.where(rows[:, feature] <= threshold, tree_values(low, rows), tree_values(high, rows))


@dataclass
class PrivateDataModel:
    """Boosted trees with their weights, and the least margin of each kind that counts as private."""

    trees: list[tuple[float, tuple | float]]
    thresholds: dict[str, float]

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return np.zeros(len(rows)) + sum(weight * tree_values(tree, rows) for weight, tree in self.trees)

    def spans(self, texts: pd.Series) -> list[list[tuple[str, int, int, bool]]]:
        """Each text's spans by start and kind: the strict ones, and those that the trees add beside them.
        Of overlapping additions the one with the higher margin stays."""
        strict = [strict_spans(t) for t in texts]
        found = [(i, span) for i, t in enumerate(texts) for span in candidates(t)] if self.trees else []
        added: list[list[tuple]] = [[] for _ in strict]
        if found:
            margins = self.margins(np.array([features(texts.iloc[i], *span) for i, span in found]))
            for (i, span), margin in zip(found, margins):
                if margin >= self.thresholds[span[0]]:
                    added[i].append((-margin, span))
        out = []
        for sure, more in zip(strict, added):
            taken: list[tuple[int, int]] = []  # what is covered, without overlaps
            for start, end in sorted(span[1:] for span in sure):
                if taken and start < taken[-1][1]:
                    start, end = taken[-1][0], max(end, taken.pop()[1])
                taken.append((start, end))
            spans = [(*span, True) for span in sure]
            for _, (kind, start, end) in sorted(more):
                at = bisect(taken, (end, 0))  # the stretches before this place start before ``end``
                if not at or taken[at - 1][1] <= start:
                    insort(taken, (start, end))
                    spans.append((kind, start, end, False))
            out.append(sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2])))
        return out

    def found(self, docs: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
        """``docs`` with the column ``name``: kind, start, end (in code points, end exclusive) and whether the
        format is strict. Null and empty texts have no spans; a column of that name is replaced."""
        @F.pandas_udf(SPANS)
        def spans(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("kind", "start", "end", "strict"), x)) for x in found] for found in self.spans(texts)])

        return docs.withColumn(name, spans(F.coalesce(text, F.lit(""))))

    def redacted(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with every span of personal data replaced by its kind in brackets; null texts stay null."""
        @F.pandas_udf("string")
        def clean(texts: pd.Series) -> pd.Series:
            out = []
            for whole, found in zip(texts, self.spans(texts.fillna(""))):
                parts, at = [], 0
                for kind, start, end, _ in found:
                    if start >= at:
                        parts += [whole[at:start], f"[{kind}]"]
                    at = max(at, end)
                out.append("".join(parts) + whole[at:] if found else whole)
            return pd.Series(out)

        return docs.withColumn(text, clean(text))


def fit(docs: DataFrame, text: str = "text", values: int = 32_000, precision: float = 0.98, trees: int = 20) -> PrivateDataModel:
    """Learn from every text, with made-up values written into it: one each, and up to eight where that gives
    fewer than ``values`` in all.

    A third of the texts sets the thresholds: each kind's is the lowest margin, in steps of 0.001, from which at
    least ``precision`` of their examples are private. Without texts, only strict formats are found. Equal examples
    are counted and learnt once with that weight, so the trees meet far fewer rows than the corpus has.
    """
    texts = docs.where(F.length(text) > 0)
    each = min(8, -(-values // max(texts.count(), 1)))

    @F.pandas_udf("array<struct<values:array<double>,private:double>>")
    def learnt(texts: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series([examples(t, seed, each) for t, seed in zip(texts, seeds)])

    seed = F.pmod(F.xxhash64(text, F.lit(1)), F.lit(1 << 31))
    known = stored(texts.select((seed % 3 == 0).alias("held"), F.explode(learnt(F.col(text), seed)).alias("x"))
                   .groupBy("held", "x.values", "x.private").agg(F.count(F.lit(1)).cast("double").alias("weight")),
                   "private-data-examples")
    if known.where("NOT held").agg(F.count_distinct("private")).first()[0] < 2:
        return PrivateDataModel([], {})
    ready = known.where("NOT held").withColumn("features", array_to_vector("values"))
    fitted = GBTClassifier(labelCol="private", weightCol="weight", maxIter=trees, maxDepth=5, stepSize=0.3, seed=7).fit(ready)
    model = PrivateDataModel([(w, tree_of(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees)], {})

    @F.pandas_udf("long")
    def step(rows: pd.Series) -> pd.Series:
        return pd.Series(np.floor(model.margins(np.stack(rows)) * 1000).astype("int64") if len(rows) else [], dtype="int64")

    kind = F.array_position(F.slice("values", 1, len(KINDS)), F.lit(1.0)) - 1
    # One row for each kind and step, however large the corpus is.
    steps = (known.where("held").groupBy(kind.alias("kind"), step("values").alias("step"))
             .agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("private")).alias("private")).toPandas())
    for i, name in enumerate(KINDS):
        own = steps[steps["kind"] == i].sort_values("step", ascending=False)
        good = own["step"][own["private"].cumsum() >= precision * own["n"].cumsum()]
        model.thresholds[name] = float(good.iloc[-1]) / 1000 if len(good) else np.inf
    return model


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of strict spans by kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = fit(docs).found(docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x.strict & (x.kind == kind))).cast("long").alias(f"n_{kind}")
    strict = listed(F.filter("spans", lambda x: x.strict))
    return found.select("doc_id", *map(count, KINDS), F.sha2(strict, 256).alias("base_sha256"), listed("spans").alias("spans"))
