"""Personal data: strict formats against plain regular expressions, and what the trees add.

All addresses and numbers in this file are made up for the tests.
"""

import random
import re
import time

import pandas as pd
import pytest

from cardstar.llm import private_data

STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def counts(kind, span):
    digits = [int(x) for x in re.findall("[0-9]", span)]
    if kind == "ip":
        return all(int(x) <= 255 for x in span.split("."))
    if kind == "card":
        odd, even = digits[-1::-2], [2 * x for x in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(odd) + sum(x // 10 + x % 10 for x in even)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_search(text):
    return sorted((kind, *x.span()) for kind, pattern in STRICT.items() for x in re.finditer(pattern, text) if counts(kind, x[0]))


def test_strict_spans_equal_plain_search():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("@@..a1 +-(9255 4") for _ in range(rng.randint(0, 40)))
        assert sorted(private_data.strict_spans(text)) == plain_search(text)


@pytest.mark.parametrize("text", ["a" * 400_000, "1" * 400_000, "1." * 200_000, "+1" * 200_000, "[ at" * 100_000, "1 " * 200_000])
def test_long_runs_take_linear_time(text):
    started = time.process_time()
    private_data.PrivateDataModel([(1.0, 0.0)], dict.fromkeys(private_data.KINDS, 1.0)).spans(pd.Series([text]))
    assert time.process_time() - started < 10


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abdeghiklmnorstu") for _ in range(6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(40))) for i in range(600)]
    return private_data.fit(spark.createDataFrame(rows, "doc_id long, text string"), trees=10)


def test_spans_beside_the_strict_ones(spark, model):
    texts = ["Call (555) 010-4477 now", "card 4111.1111.1111.1111 thanks", "mail jo (at) corp.example ok", None, "",
             "on 2024-03-01 12:30 we sold 1,200,300.50", "jo@corp.example or +1 (974) 555-0136, twice jo@corp.example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS spans", "1 AS kind")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["strict"]) for s in r["spans"]] for r in model.found(docs).collect()}
    assert found == {0: [("phone", 5, 19, False)], 1: [("card", 5, 24, False)], 2: [("email", 5, 25, False)], 3: [], 4: [], 5: [],
                     6: [("email", 0, 15, True), ("phone", 19, 36, True), ("email", 44, 59, True)]}
    clean = {r["doc_id"]: r["text"] for r in model.redacted(docs).collect()}
    assert clean[0] == "Call [phone] now" and clean[6] == "[email] or [phone], twice [email]"
    assert (clean[3], clean[4], clean[5]) == (None, "", texts[5])


def test_every_text_is_learnt_from(spark, monkeypatch, tmp_path):
    def seen(text, seed, values):  # each text leaves a mark
        (tmp_path / text).touch()
        return [{"values": [1.0, 0.0, 0.0, 0.0, float(seed % 2)], "private": float(seed % 2)}]

    monkeypatch.setattr(private_data, "examples", seen)
    private_data.fit(spark.range(9000).selectExpr("concat('t', id) AS text"), trees=1)
    assert len(list(tmp_path.iterdir())) == 9000


def test_without_texts_only_strict_spans(spark, documents, no_documents):
    model = private_data.fit(no_documents)
    assert model.found(no_documents).collect() == []
    assert {r["doc_id"]: len(r["spans"]) for r in model.found(documents).collect()} == {r["doc_id"]: 0 for r in documents.collect()}


def test_registered_columns(spark, tmp_path):
    text = "Ünï: jo@corp.example, 10.0.0.7, 4111 1111 1111 1111"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = private_data.document_private_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert first["spans"] == "email:5:20,ip:22:30,card:32:51"
    assert (first["n_email"], first["n_ip"], first["n_card"], first["n_phone"]) == (1, 1, 1, 0)
    import hashlib
    assert first["base_sha256"] == hashlib.sha256(first["spans"].encode()).hexdigest()
    assert (second["spans"], second["base_sha256"]) == ("", hashlib.sha256(b"").hexdigest())
