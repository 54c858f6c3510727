"""Sharding, near-duplicates, mixing, decontamination and licences, against plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from cardstar.llm import decontamination, licenses, mixing, near_duplicates, sharding
from cardstar.llm.license_texts import MIT_TEXT, TEMPLATES


def test_shards_hold_every_row_once(documents):
    out = sharding.shuffled_shards(documents.union(documents.limit(5)), shards=8).collect()
    counts = Counter(r["shard"] for r in out)
    assert len(out) == documents.count() + 5
    assert max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(n))
    again = sharding.shuffled_shards(documents.union(documents.limit(5)).repartition(3), shards=8).collect()
    place = lambda rows: sorted((r["shard"], r["slot"], r["doc_id"], r["size"]) for r in rows)
    assert place(out) == place(again)


def test_shards_keep_rows_that_share_a_key(spark):
    rows = [(1, f"text {i}" if i % 3 else None, i, "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _bucket int, _PLACE string")
    out = sharding.shuffled_shards(docs, shards=7)
    assert sorted(map(tuple, out.select(*docs.columns).collect()), key=lambda r: r[2]) == rows
    places = lambda df: {r["_bucket"]: (r["shard"], r["slot"]) for r in df.collect()}
    assert places(out) == places(sharding.shuffled_shards(docs.repartition(5), shards=7))


def test_shards_of_nothing(no_documents):
    assert sharding.shuffled_shards(no_documents).collect() == []


def slow_fingerprint(text):
    words = [w for w in re.split("[ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reached(prints, distance):
    """prints: fingerprints by doc_id."""
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_brute_force(documents):
    found = near_duplicates.near_duplicates(documents).collect()
    prints = {r["doc_id"]: slow_fingerprint(r["text"]) for r in documents.collect()}
    assert {r["doc_id"]: r["fingerprint"] % 2 ** 64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == smallest_reached(prints, 3)


def test_near_duplicates_of_nothing(no_documents):
    assert near_duplicates.near_duplicates(no_documents).collect() == []


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_bit_sliced_distance(distance):
    rng = np.random.default_rng(distance)
    prints = np.repeat(rng.integers(0, 2 ** 63, 40, dtype=np.uint64), 5)
    for i in range(len(prints)):
        for bit in rng.integers(0, 64, i % 8):
            prints[i] ^= np.uint64(1) << np.uint64(bit)
    root = near_duplicates.linked_groups(prints, distance)
    expected = smallest_reached({i: int(p) for i, p in enumerate(prints)}, distance)
    assert root.tolist() == [expected[i] for i in range(len(prints))]
    for a, b in zip(prints, prints[1:]):  # near ones agree on a pair of blocks
        if int(a ^ b).bit_count() <= distance:
            assert any(int(a) & m == int(b) & m for m in near_duplicates.block_masks(distance))


def test_a_large_group_of_near_copies_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 16)
    chain = [(i, (1 << 40) ^ ((1 << i % 40) - 1)) for i in range(40)]  # each one bit from the next
    links = near_duplicates.near_links(spark.createDataFrame(chain, "node long, fingerprint long"), 3)
    assert {r["label"] for r in near_duplicates.components(links).collect()} == {0}


def test_mix_meets_targets(documents):
    out = mixing.mixed_copies(documents).collect()
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    words, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        words[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
        target[source[r["doc_id"]]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert len(out) == documents.count()
    assert sum(target.values()) == pytest.approx(min(1.5 * sum(words.values()), 2 * sum(words.values())))
    for s in ("a", "b", None):  # "c" is one long document, which has whole copies only
        assert target[s] <= 2 * words[s] + 1e-6 and abs(taken[s] - target[s]) <= 16
    assert sorted(map(tuple, out)) == sorted(map(tuple, mixing.mixed_copies(documents.repartition(5)).collect()))


def test_mix_targets_follow_the_weights(documents):
    words = Counter()
    for r in documents.collect():
        words[r["source"]] += len([w for w in re.split("[ \t-\r]+", r["text"] or "") if w])
    order = sorted((s for s in words if s is not None)) + [s for s in words if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, target = set(), {}
    while True:  # what a source can't take goes to the others by weight
        left = 1.5 * sum(words.values()) - sum(2 * words[s] for s in full)
        open_weight = sum(weight[s] for s in words if s not in full)
        target = {s: 2 * words[s] if s in full else left * weight[s] / open_weight for s in words}
        over = {s for s in words if s not in full and target[s] > 2 * words[s]}
        if not over:
            break
        full |= over
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    for r in mixing.mixed_copies(documents).collect():
        assert r["target"] == pytest.approx(target[source[r["doc_id"]]])
        assert r["source_size"] == words[source[r["doc_id"]]]


def test_mix_of_nothing(no_documents):
    assert mixing.mixed(no_documents).collect() == []


def test_mix_repeats_whole_rows(documents):
    copies = {r["doc_id"]: r["copies"] for r in mixing.mixed_copies(documents).collect()}
    mixed = mixing.mixed(documents)
    assert mixed.columns == documents.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({d: n for d, n in copies.items() if n})


def test_benchmark_items_inside_documents(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    most = item.replace("omicron", "other")  # 10 of 11 shingles
    half = " ".join(item.split()[:8])
    noise = " ".join(f"w{i}" for i in range(5000))
    docs = spark.createDataFrame([
        (1, f"{noise} {item.upper()}! {noise}"), (2, f"{noise}, {most}."), (3, f"{half} {noise}"), (4, None), (5, ""),
        (6, "two words"), (7, "two words more"), (8, item), (8, item)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "Two words."), (1, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(1, 1): 1.0, (2, 1): pytest.approx(10 / 11), (8, 1): 1.0, (6, 4): 1.0, (7, 4): 1.0}
    kept = decontamination.without_items(docs.withColumn("item_id", docs["doc_id"]), items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]
    assert decontamination.contained_items(docs, items.limit(0)).collect() == []


def test_benchmark_items_without_spaces(spark):
    items = spark.createDataFrame([(1, "今天天气很好我们去公园散步"), (2, "วันนี้อากาศดีมากเราไปเดินเล่น")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "他说今天天气很好我们去公园散步然后回家。"), (2, "เขาบอกว่าวันนี้อากาศดีมากเราไปเดินเล่นกัน"), (3, "他说今天很好。")],
                                 "doc_id long, text string")
    found = decontamination.contained_items(docs, items).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1.0), (2, 2, 1.0)]


def test_licences(spark):
    docs = spark.createDataFrame([
        (1, "Some prose.\nreleased under the MIT license\nMore prose."), (2, f"Intro line\n\n{MIT_TEXT.lower()}"),
        (3, "Nothing is licensed here, and the license plate of the car was never released."), (4, None), (5, ""),
        (6, "This work is licensed under the GNU General Public License, version 3.")], "doc_id long, text string")
    found = licenses.license_mentions(docs).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "MIT"), (2, "MIT"), (6, "GPL-3.0")}
    # The licence's paragraphs are near it only together, and so with the line above them.
    assert all(r["similarity"] > 0.99 if r["doc_id"] == 2 else r["similarity"] == 1 for r in found)


def test_licences_inside_longer_documents(spark):
    prose = "\n\n".join(f"Paragraph {i} of this manual tells how part {i} is used, and why it was built." for i in range(40))
    short = "Some words first. This project is licensed under the MIT License. More words follow, as they do in a manual."
    texts = {**dict(enumerate((wording for _, wording in TEMPLATES), 100)), 1: short}
    docs = spark.createDataFrame([(i, f"{prose}\n\n{text}\n\n{prose}") for i, text in texts.items()], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]): (r["similarity"], r["passage"]) for r in licenses.license_mentions(docs).collect()}
    assert set(found) == {(i, name) for i, (name, _) in enumerate(TEMPLATES, 100)} | {(1, "MIT")}
    assert found[1, "MIT"] == (1, "This project is licensed under the MIT License.")
    assert all(found[i, name][0] == 1 for i, (name, _) in enumerate(TEMPLATES, 100))
    assert found[100, "MIT"] == (1, MIT_TEXT)


def test_full_licence_texts(spark):
    """Without the appendix, which holds the notice for source files."""
    full = {name: re.split("END OF TERMS AND CONDITIONS|Exhibit A - ", text)[0] for name, text in TEMPLATES}
    names = ["AGPL-3.0", "Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"]
    docs = spark.createDataFrame([(name, full[name]) for name in names], "doc_id string, text string")
    assert sorted((r["doc_id"], r["license"]) for r in licenses.license_mentions(docs).collect()) == [(x, x) for x in names]
