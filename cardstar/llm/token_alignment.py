"""Alignment of two tokenizers over a corpus, with counts of the token pairs that meet.

Both tokenizers cut the same bytes. Where their tokens end together, a group of tokens of each
side stands for the same stretch of text; tokens whose bytes overlap are linked. How often a pair
is linked in the whole corpus tells which token of one vocabulary stands for which of the other.

Pair-document records would fill memory, so they are counted outside of it: each task writes
them in runs, sorted by side and compressed with zstd, next to the run's own pairs. Spark
partitions these pairs, merges the runs and sums each pair; those of one right-hand token lie
together, which gives its maximum. Each run then gets back the counts of its own pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardstar.llm.tables import stored

RUN_LINKS = 1 << 20
BATCH_CHARACTERS = 1 << 21
JOINED_CHUNKS = 1000
# White space of the Unicode standard. A chunk ends before a space or line feed that follows another sign.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
OTHER_SPACES = SPACES.replace(r"\t-\r ", r"\t\x0b-\r")
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+(?:[{OTHER_SPACES}][{SPACES}]*[^{SPACES}]*)*|[{SPACES}]+")
FIRST = " ."  # stands before joined chunks, so that the added space never belongs to one of them
RUN = pa.schema([
    ("run", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("n_groups", pa.list_(pa.int64())), ("n_links", pa.list_(pa.int64())), ("groups", pa.list_(pa.string())),
    ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),  # the run's own pairs
    ("record_ends", pa.list_(pa.int64())), ("record_pairs", pa.list_(pa.int32())), ("record_times", pa.list_(pa.int32()))])
RUN_TYPE = ("run string, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
            "groups array<string>, a array<int>, b array<int>, times array<long>, record_ends array<long>, "
            "record_pairs array<int>, record_times array<int>")
ALIGNED = pa.schema([("doc_id", pa.int64()), *((x, pa.int64()) for x in (
    "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups", pa.string())])
ALIGNED_TYPE = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def byte_letters() -> dict[str, int]:
    """The letters of byte-level vocabularies: printable bytes stand for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(plain)))}


class BytePairs:
    """A byte-level tokenizer of the tokenizers library."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for entry, i in self.tokenizer.get_vocab().items():
            self.tokens[i] = bytes(letters[x] for x in entry)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts that begin with a space."""
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Pieces:
    """A sentencepiece tokenizer, which adds the first space itself."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        piece = self.model.id_to_piece
        self.tokens = [bytes([int(piece(i)[1:-1], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode()
                       for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode([t[1:] for t in texts], num_threads=1)


class BothSides:
    """Encodes texts with two byte-pair tokenizers, each distinct chunk once.

    Neither tokenizer has an entry in which a space or a line feed follows another sign, and the byte-level one
    parts white space from what stands before it. So a chunk that begins with a space or line feed is coded
    alike wherever it stands.
    """

    def __init__(self, left: BytePairs, right: Pieces, remembered: int = 400_000):
        self.sides, self.remembered = (left, right), remembered
        self.sizes = [np.array([len(x) for x in side.tokens]) for side in self.sides]
        # Chunks used lately and those used before, as the ids of both sides; None if these don't spell the chunk.
        self.recent: dict[str, tuple[bytes, bytes] | None] = {}
        self.older: dict[str, tuple[bytes, bytes] | None] = {}

    def learn(self, chunks: list[str]) -> None:
        whole = "".join([FIRST, *chunks])
        ends = np.cumsum([len(x.encode()) for x in (FIRST, *chunks)])
        coded = []
        for side, sizes in zip(self.sides, self.sizes):
            ids = np.array(side.encode([whole])[0], np.uint32)
            stops = np.cumsum(sizes[ids])
            at = np.searchsorted(stops, ends)
            if b"".join([side.tokens[i] for i in ids.tolist()]) != whole.encode() or not (stops[at] == ends).all():
                coded = None  # some chunk doesn't come back, or ends in white space
                break
            at, raw = ((at + 1) * 4).tolist(), ids.tobytes()
            coded.append([raw[a:b] for a, b in zip(at, at[1:])])
        if coded:
            self.recent.update(zip(chunks, zip(*coded)))
        elif len(chunks) > 1:
            self.learn(chunks[:len(chunks) // 2])
            self.learn(chunks[len(chunks) // 2:])
        else:
            self.recent[chunks[0]] = None

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """The ids of each text, after a space, on both sides; None if either side doesn't give the text back."""
        if len(self.recent) > self.remembered // 2:
            self.recent, self.older = {}, self.recent
        parted = [CHUNK.findall(f" {t}") for t in texts]
        new = []
        for chunk in set().union(*parted) - self.recent.keys():
            if chunk in self.older:
                self.recent[chunk] = self.older[chunk]
            else:
                new.append(chunk)
        for first in range(0, len(new), JOINED_CHUNKS):
            self.learn(new[first:first + JOINED_CHUNKS])
        out = []
        for chunks in parted:
            coded = [self.recent[x] for x in chunks]
            out.append(None if None in coded else tuple(
                np.frombuffer(b"".join([x[side] for x in coded]), np.uint32) for side in (0, 1)))
        return out


@dataclass
class Alignment:
    """Of several texts: token ids of both sides, the groups that each token belongs to, and the links.

    ends_a, ends_b, group_ends, link_ends: for each text, how many tokens, groups and links end with it.
    """

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    group_ends: np.ndarray
    link_ends: np.ndarray


def align(a: list[np.ndarray], b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align the tokens of texts; both sides of a text cover the same bytes. sizes: bytes of each vocabulary entry."""
    ends_a, ends_b = (np.cumsum([len(x) for x in side], dtype=np.int64) for side in (a, b))
    a, b = (np.concatenate(side).astype(np.int64) for side in (a, b))
    stop_a, stop_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
    size = int(stop_a[-1]) if len(a) else 0
    in_a, in_b = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
    in_a[stop_a], in_b[stop_b] = True, True
    joint_a, joint_b = in_b[stop_a], in_a[stop_b]
    group_a, group_b = np.cumsum(joint_a) - joint_a, np.cumsum(joint_b) - joint_b
    # Right-hand tokens that end before each byte: the first and last one that a left-hand token overlaps.
    before = np.cumsum(in_b)
    first, last = before[stop_a - sizes_a[a]], before[stop_a - 1]
    links = last - first + 1
    link_stops = np.cumsum(links)
    linked_b = np.arange(links.sum()) - np.repeat(link_stops - links - first, links)
    at = lambda totals, ends: np.concatenate([[0], totals])[ends]
    return Alignment(a, b, group_a, group_b, np.repeat(a, links), b[linked_b], ends_a, ends_b,
                     at(np.cumsum(joint_a), ends_a), at(link_stops, ends_a))


def group_texts(found: Alignment, vocabulary: int) -> Iterator[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    # Each token's place when the groups follow each other, left side first, and the sign after it.
    tokens_a, tokens_b = np.bincount(found.group_a), np.bincount(found.group_b)
    place_a = np.arange(len(found.a)) + (np.cumsum(tokens_b) - tokens_b)[found.group_a]
    place_b = np.arange(len(found.b)) + np.cumsum(tokens_a)[found.group_b]
    last = lambda groups: np.append(groups[1:] != groups[:-1], True)
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    codes[place_a] = found.a + vocabulary * last(found.group_a)
    codes[place_b] = found.b + 2 * vocabulary * last(found.group_b)
    written = written_ids(vocabulary)
    ends = found.ends_a + found.ends_b
    for start, end in zip([0, *ends], ends):
        yield "".join([written[x] for x in codes[start:end].tolist()])[:-1]


_WRITTEN: dict[int, list[str]] = {}


def written_ids(vocabulary: int) -> list[str]:
    """All ids in decimal, followed by each of the three signs."""
    if vocabulary not in _WRITTEN:
        _WRITTEN[vocabulary] = [f"{i}{sign}" for sign in ",|;" for i in range(vocabulary)]
    return _WRITTEN[vocabulary]


class RunWriter:
    """Gathers aligned texts and gives their pair-document records as runs."""

    def __init__(self, task: int, vocabulary: int):
        self.task, self.vocabulary, self.written = task, vocabulary, 0
        self.clear()

    def clear(self) -> None:
        self.documents: list[tuple] = []  # doc_id, the counts n_a to n_links, groups
        self.links: list[np.ndarray] = []
        self.held = 0

    def add(self, doc_id: int | None, counts: tuple = (0, 0, 0, 0), groups: str = "", links: np.ndarray | None = None) -> None:
        """links: each as the right-hand id times the size of the vocabularies, plus the left-hand id."""
        self.documents.append((doc_id, *counts, groups))
        self.links.append(np.zeros(0, np.int64) if links is None else links)
        self.held += len(self.links[-1]) + 1

    def run(self) -> pa.RecordBatch:
        pairs, places = np.unique(np.concatenate(self.links), return_inverse=True)  # right-hand side first
        texts = np.repeat(np.arange(len(self.links)), [len(x) for x in self.links])
        records, times = np.unique(texts * max(len(pairs), 1) + places, return_counts=True)
        texts, places = np.divmod(records, max(len(pairs), 1))
        right, left = np.divmod(pairs, self.vocabulary)
        columns = [*map(list, zip(*self.documents)), left, right, np.bincount(places, times, len(pairs)).astype(np.int64),
                   np.searchsorted(texts, np.arange(len(self.links)), "right"), places, times]
        self.written += 1
        row = [pa.array([f"{self.task}-{self.written}"])] + [
            pa.array([x], type=field.type) for x, field in zip(columns, list(RUN)[1:])]
        self.clear()
        return pa.RecordBatch.from_arrays(row, schema=RUN)


def write_runs(docs: DataFrame, byte_pairs: bytes, pieces: bytes, whole_groups: bool = True) -> DataFrame:
    """Stored runs of aligned documents and their pair counts; see ``RUN``."""
    models = docs.sparkSession.sparkContext.broadcast({"models": (byte_pairs, pieces)})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held_here = models.value  # a worker process keeps its copy of the broadcast, so later tasks find the tokenizers
        if "sides" not in held_here:
            held_here["sides"] = BothSides(BytePairs(held_here["models"][0]), Pieces(held_here["models"][1]))
        sides = held_here["sides"]
        vocabulary = max(map(len, sides.sizes))
        writer = RunWriter(TaskContext.get().partitionId(), vocabulary)

        def aligned(doc_ids: list, texts: list[str]) -> Iterator[pa.RecordBatch]:
            coded = dict(enumerate(sides.encode(texts)))
            for i, doc_id in enumerate(doc_ids):
                if coded[i] is None:
                    writer.add(doc_id)
                    del coded[i]
            if not coded:
                return
            found = align(*zip(*coded.values()), *sides.sizes)
            links, start = found.linked_b * vocabulary + found.linked_a, 0
            counts = np.diff(np.stack([found.ends_a, found.ends_b, found.group_ends, found.link_ends]), prepend=0).T.tolist()
            for doc_id, numbers, end, groups in zip([doc_ids[i] for i in coded], counts, found.link_ends, group_texts(found, vocabulary)):
                writer.add(doc_id, numbers, groups if whole_groups else hashlib.sha256(groups.encode()).hexdigest(), links[start:end])
                start = end
                if writer.held >= RUN_LINKS:
                    yield writer.run()

        for batch in batches:
            doc_ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if not text:
                    writer.add(doc_id)
                    continue
                doc_ids.append(doc_id)
                texts.append(text)
                held += len(text)
                if held >= BATCH_CHARACTERS:
                    yield from aligned(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
            if texts:
                yield from aligned(doc_ids, texts)
        if writer.held:
            yield writer.run()

    return stored(docs.select("doc_id", "text").mapInArrow(encode, RUN_TYPE), "aligned-runs", compression="zstd")


def pair_counts(runs: DataFrame) -> DataFrame:
    """b, a, count and whether no other left-hand token is linked to b more often (``best``)."""
    pairs = runs.select(F.explode(F.arrays_zip("b", "a", "times")).alias("x")).select("x.*")
    counts = pairs.groupBy("b", "a").agg(F.sum("times").alias("count"))
    # One token meets at most the whole other vocabulary.
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def with_counts(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document its numbers of tokens, groups and links, ``n_best`` and ``count_sum`` of its links, and ``groups``."""
    own = runs.select("run", F.posexplode(F.arrays_zip("b", "a")).alias("place", "x")).select("run", "place", "x.*")
    back = own.join(counts, ["b", "a"]).select(F.col("run").alias("run"), "place", "count", "best")

    def finish(run: pa.Table, found: pa.Table) -> pa.Table:
        column = lambda name: run[name].combine_chunks().flatten()
        count, best = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        place = found["place"].to_numpy()
        count[place], best[place] = found["count"].to_numpy(), found["best"].to_numpy()
        pairs, times, ends = (column(f"record_{x}").to_numpy() for x in ("pairs", "times", "ends"))
        sums = [np.diff(np.concatenate([[0], np.cumsum(values[pairs] * times)])[ends], prepend=0) for values in (best, count)]
        return pa.Table.from_arrays([column(x) for x in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
                                    + [pa.array(x) for x in sums] + [column("groups")], schema=ALIGNED)

    kept = runs.drop("a", "b", "times")
    return kept.groupBy("run").cogroup(back.groupBy("run")).applyInArrow(finish, ALIGNED_TYPE)


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer align in every document.

    tokenizers: the folder of byte_bpe_50k.json and piece_bpe_32k.model; by default that in TOKENIZER_DIR.
    Texts that are null or empty, or that a tokenizer does not give back unchanged, have no tokens.
    """
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            models.append(file.read())
    runs = write_runs(spark.read.parquet(f"{folder}/documents.parquet"), *models, whole_groups=False)
    return with_counts(runs, stored(pair_counts(runs), "pair-counts")).withColumnRenamed("groups", "groups_sha256")
