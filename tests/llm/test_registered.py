"""The corpus jobs and the pipeline over small tables made up for the test."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardstar.llm import decontamination, licenses, mixing, near_duplicates, nearest, sharding, toxicity

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, root = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choice("abdeghiklmnorstu") for _ in range(6)) for _ in range(300)]
    docs = []
    for i in range(240):
        text = [rng.choice(words) for _ in range(rng.randint(20, 60))]
        if i % 5 == 0:
            text[3:3] = ["you", "stupid", "idiot", "moron"]
        if i % 40 == 7:
            text += ITEM.split()
        docs.append((i, " ".join(text), "en", rng.choice("ab"), 0))
    docs += [(1000 + i, docs[1][1], "en", "a", 0) for i in range(5)] + [(2000, None, None, None, None), (2001, "", "en", "b", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    vectors = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(120)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root


def test_toxicity_rows(spark, folder):
    rows = {r["doc_id"]: r for r in toxicity.document_toxicity(spark, folder).collect()}
    assert len(rows) == 247
    for i, r in rows.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and r["predicted"] == int(r["score"] >= 0.5)
    assert sum(r["predicted"] == int(i % 5 == 0) for i, r in rows.items() if i < 240) > 230


def test_near_duplicate_rows(spark, folder):
    rows = {r["doc_id"]: r for r in near_duplicates.document_components(spark, folder).collect()}
    assert {rows[i]["component_id"] for i in (1, *range(1000, 1005))} == {1}
    assert rows[2000]["fingerprint"] == "0" * 16 and len(rows[5]["fingerprint"]) == 16


def test_shard_rows(spark, folder):
    rows = sharding.document_shards(spark, folder).collect()
    assert len(rows) == 247 and {r["law"] for r in rows} == {"rows"} and {r["shard"] for r in rows} == set(range(8))
    assert {r["size"] for r in rows if r["doc_id"] >= 2000} == {1}


def test_mix_leak_licence_and_vector_rows(spark, folder):
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mixing.source_mix(spark, folder).collect())
    assert {r["doc_id"] for r in decontamination.benchmark_leaks(spark, folder).collect()} == set(range(7, 240, 40))
    assert licenses.document_licenses(spark, folder).collect() == []
    found = nearest.nearest_vectors(spark, folder).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, k) for q in (0, 50, 100) for k in range(1, 6)]


def test_pipeline(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"] for r in out.collect()}
    assert not kept & set(range(7, 240, 40))  # benchmark items
    assert len(kept & set(range(0, 240, 5))) <= 4  # toxic texts
    assert len(kept & {1, *range(1000, 1005)}) <= 1  # copies
    assert out.groupBy("shard").count().agg(F.max("count") - F.min("count")).first()[0] <= 1
