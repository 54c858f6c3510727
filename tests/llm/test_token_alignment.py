"""Aligned tokenizers against a plain search over all token pairs."""

import hashlib
import os
import random
from collections import Counter

import pytest

from cardstar.llm import token_alignment


@pytest.fixture(scope="module")
def models():
    out = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            out.append(file.read())
    return out


TEXTS = ["Hello wörld  foo\n\tbar 漢字 <s> </s> <|endoftext|> <0x41>", "", None, "a", " ", "  two\r\nlines   ", "under▁score",
         "the cat and the dog and the bird", "the cat and the dog and the bird", "naïve 🙂 emoji, é", "word " * 3000]


def spans(tokens, ids):
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + len(tokens[i])))
        at += len(tokens[i])
    return out


def plain(texts, models):
    """Per text n_a, n_b, n_groups, n_links, n_best, count_sum and groups."""
    left, right = token_alignment.BytePairs(models[0]), token_alignment.Pieces(models[1])
    found, total = [], Counter()
    for text in texts:
        a, b = (spans(side.tokens, side.encode([f" {text}"])[0]) if text else [] for side in (left, right))
        if text and not all(b"".join(side.tokens[i] for i, *_ in x) == f" {text}".encode() for side, x in ((left, a), (right, b))):
            a = b = []
        links, first = [], 0
        for i, s, e in a:
            while b[first][2] <= s:
                first += 1
            at = first
            while at < len(b) and b[at][1] < e:
                links.append((i, b[at][0]))
                at += 1
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, p, q = [], 0, 0
        for end in ends:
            sides = []
            for tokens, start in ((a, p), (b, q)):
                stop = start
                while stop < len(tokens) and tokens[stop][2] <= end:
                    stop += 1
                sides.append((",".join(str(i) for i, *_ in tokens[start:stop]), stop))
            (x, p), (y, q) = sides
            groups.append(f"{x}|{y}")
        total.update(links)
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    return [(na, nb, n, len(links), sum(total[x] == most[x[1]] for x in links), sum(total[x] for x in links), groups)
            for na, nb, n, links, groups in found]


@pytest.mark.parametrize("run_links, batch", [(1 << 20, 1 << 20), (20, 30)])
def test_equal_to_plain_search(spark, models, monkeypatch, run_links, batch):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", run_links)
    monkeypatch.setattr(token_alignment, "BATCH_CHARACTERS", batch)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, run string, a int")
    runs = token_alignment.write_runs(docs, *models)
    found = token_alignment.with_counts(runs, token_alignment.pair_counts(runs)).orderBy("doc_id").collect()
    expected = plain(TEXTS, models)
    assert [tuple(r) for r in found] == [(i, *x) for i, x in enumerate(expected)]
    assert expected[6][0] == 0 and expected[5][0] > 0  # U+2581 reads as a space, so that text does not come back


def test_registered_columns(spark, models, tmp_path):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    found = {r["doc_id"]: r for r in token_alignment.document_alignment(spark, str(tmp_path)).collect()}
    for i, x in enumerate(plain(TEXTS, models)):
        assert found[i]["groups_sha256"] == (hashlib.sha256(x[-1].encode()).hexdigest() if x[-1] else "")
        assert found[i]["count_sum"] == x[5]
    assert token_alignment.document_alignment(spark, f"{tmp_path}/none").collect() == []


def test_chunks_are_coded_as_in_whole_texts(models):
    rng = random.Random(3)
    left, right = token_alignment.BytePairs(models[0]), token_alignment.Pieces(models[1])
    sides = token_alignment.BothSides(left, right, remembered=2000)
    parts = ["the", "Th", ";", ")", "'s", "12", "é", "\r", "\n", " ", " ", "  ", "\t", "\xa0", "\x1c", "/*", "字", "\u200a", "}"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(20_000)]
    for start in range(0, len(texts), 1000):
        some = texts[start:start + 1000]
        for text, coded in zip(some, sides.encode(some)):
            whole = [side.encode([f" {text}"])[0] for side in (left, right)]
            assert [x.tolist() for x in coded] == whole, text
