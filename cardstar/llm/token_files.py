"""Token ids of a corpus in compressed files that decode in parallel.

A file row, a segment, holds the ids of successive documents. One table of symbol
frequencies serves the whole segment. Its ids are cut into blocks, and each block is coded on
its own by a range variant of asymmetric numeral systems (rANS): many lanes, each with a state
of 64 bits, take turns and write 32-bit words to one stream. The checkpoint of a block holds
where its words begin, the lanes' last states and a checksum, so any block can be decoded alone.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardstar.llm.tables import stored

END_ID = 2
SEGMENT_IDS = 2_000_000
BLOCK_IDS = 1 << 18
LANES = 1024
SLICE_ROWS = 4096
JOINED_WORDS = 1000
SCALE = 22  # frequencies of a segment add up to 2 ** SCALE
LOW = np.uint64(1 << 31)  # states stay in [2 ** 31, 2 ** 63)
WORD = np.uint64(32)
# A letter and the punctuation after it at a word's end.
WORD_END = r"(\p{L})([.,;:!?%$&*#|]+\s)"

BLOCK = "struct<ids:int,word_start:long,words:int,states:binary,crc32:long>"
SEGMENT = ("part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, symbols binary, "
           f"frequencies binary, blocks array<{BLOCK}>, words binary")


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2 ** SCALE, none below 1."""
    scaled = np.maximum(counts.astype(np.float64) * (1 << SCALE) / counts.sum(), 1).astype(np.int64)
    short = (1 << SCALE) - scaled.sum()
    while short:  # rounding is settled on the largest, which it changes least
        most = scaled.argmax()
        change = max(short, 1 - scaled[most] // 2) if short < 0 else short
        scaled[most] += change
        short -= change
    return scaled.astype(np.uint64)


def encode_block(ranks: np.ndarray, frequency: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last states of the lanes and the words of one block. ranks: places of its ids in the table."""
    lanes = min(LANES, len(ranks))
    state = np.full(lanes, LOW)
    written = []
    for at in reversed(range(0, len(ranks), lanes)):
        row = ranks[at:at + lanes]
        f, x = frequency[row], state[:len(row)]
        full = x >= f << np.uint64(63 - SCALE)
        written.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> WORD, x)
        whole = x // f
        state[:len(row)] = (whole << np.uint64(SCALE)) + (x - whole * f) + start[row]
    return state, np.concatenate(written[::-1])


def decode_block(n: int, states: np.ndarray, words: np.ndarray, frequency: np.ndarray, start: np.ndarray,
                 slots: np.ndarray) -> tuple[np.ndarray, bool]:
    """Ranks of a block's ids, and whether all lanes end in the state that encoding began with.

    slots: the rank that owns each of the 2 ** SCALE places.
    """
    state, out, used = states.copy(), np.empty(n, np.int64), 0
    mask = np.uint64((1 << SCALE) - 1)
    for at in range(0, n, len(states)):
        x = state[:min(len(states), n - at)]
        place = x & mask
        rank = slots[place]
        out[at:at + len(x)] = rank
        x = frequency[rank] * (x >> np.uint64(SCALE)) + place - start[rank]
        low = x < LOW
        k = int(low.sum())
        x[low] = x[low] << WORD | words[used:used + k]
        used += k
        state[:len(x)] = x
    return out, bool((state == LOW).all())


def encode_segment(doc_ids: list[int], ids: list[np.ndarray]) -> dict:
    """A segment of whole documents. ids: each one's token ids."""
    stream = np.concatenate(ids)
    counts = np.bincount(stream)
    symbols = np.flatnonzero(counts)
    frequency = scaled_frequencies(counts[symbols])
    rank_of = np.zeros(len(counts), np.int32)
    rank_of[symbols] = np.arange(len(symbols))
    ranks = rank_of[stream]
    start = np.cumsum(frequency) - frequency
    blocks, words, at = [], [], 0
    for first in range(0, len(stream), BLOCK_IDS):
        states, coded = encode_block(ranks[first:first + BLOCK_IDS], frequency, start)
        block = stream[first:first + BLOCK_IDS]
        blocks.append({"ids": len(block), "word_start": at, "words": len(coded), "states": states.tobytes(),
                       "crc32": zlib.crc32(block.astype("<u4").tobytes())})
        words.append(coded)
        at += len(coded)
    return {"n_ids": len(stream), "doc_ids": doc_ids, "lengths": [len(x) for x in ids],
            "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequency.astype("<u4").tobytes(),
            "blocks": blocks, "words": np.concatenate(words).tobytes()}


def decode_segment(row: dict) -> np.ndarray:
    """All token ids of a segment; raises if a block's checksum differs."""
    symbols = np.frombuffer(row["symbols"], "<u4")
    frequency = np.frombuffer(row["frequencies"], "<u4").astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    slots = np.repeat(np.arange(len(symbols)), frequency.astype(np.int64))
    words, out = np.frombuffer(row["words"], "<u4"), []
    for block in row["blocks"]:
        coded = words[block["word_start"]:block["word_start"] + block["words"]]
        ranks, whole = decode_block(block["ids"], np.frombuffer(block["states"], "<u8"), coded, frequency, start, slots)
        ids = symbols[ranks]
        if not whole or zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError(f"damaged block at word {block['word_start']} of segment {row['part']}/{row['segment']}")
        out.append(ids)
    return np.concatenate(out)


class ChunkEncoder:
    """Encodes texts by their words, each distinct word once.

    Only for tokenizers that never join text across white space, nor letters with the
    punctuation that ends a word, and whose entries at the end of a word say so.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for x, i in self.tokenizer.get_vocab().items() if x.endswith("</w>")]] = True
        self.remembered = remembered
        # Chunks used lately, and those used before: the latter go when the former fill up.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encoded(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids_of(self, chunks: list[str]) -> list[bytes]:
        """The ids of distinct chunks, as bytes."""
        pieces = [self.recent.get(x) or self.older.get(x) for x in chunks]
        new = [i for i, x in enumerate(pieces) if x is None]
        # Words of letters alone are encoded many at a time; their last tokens tell them apart.
        words = [i for i in new if chunks[i].isalpha()]
        for first in range(0, len(words), JOINED_WORDS):
            part = words[first:first + JOINED_WORDS]
            ids = np.array(self.encoded([" ".join([chunks[i] for i in part])])[0], np.uint32)
            ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(ends) == len(part):  # else a letter turned into several signs
                coded, start = ids.tobytes(), 0
                for i, end in zip(part, ends.tolist()):
                    pieces[i] = coded[start:end]
                    start = end
        rest = [i for i in new if pieces[i] is None]
        for i, ids in zip(rest, self.encoded([chunks[i] for i in rest])):
            pieces[i] = array("I", ids).tobytes()
        self.recent.update(zip(chunks, pieces))
        if len(self.recent) > self.remembered // 2:
            self.recent, self.older = {}, self.recent
        return pieces

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; null reads as empty."""
        parted = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), WORD_END, r"\1 \2")
        chunks = pc.ascii_split_whitespace(parted)
        coded = chunks.flatten().dictionary_encode()
        pieces = self.ids_of(coded.dictionary.to_pylist())
        sizes = np.array([len(x) // 4 for x in pieces], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(b"".join(pieces), "<u4")
        at = coded.indices.to_numpy(zero_copy_only=False)
        # The ids of all chunks in text order: each chunk's offset plus 0, 1, 2 ... within it.
        lengths = sizes[at]
        ends = np.cumsum(lengths)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
        stream = ids[np.repeat(offsets[at], lengths) + within]
        bounds = np.concatenate([[0], ends])[chunks.offsets.to_numpy()]
        return [stream[a:b] for a, b in zip(bounds, bounds[1:])]


def write_segments(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """The corpus as stored segments in ascending order of doc_id.

    Documents are sorted across the cluster first, so each part holds a range of doc_id. A
    null text is an empty one. Segments end with the document that fills them.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": tokenizer_json})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # A worker process keeps its copy of the broadcast, so later tasks find the encoder and the words it knows.
        held_here = shared.value
        if "encoder" not in held_here:
            held_here["encoder"] = ChunkEncoder(held_here["model"])
        encoder, part, segment = held_here["encoder"], TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def full() -> pa.RecordBatch:
            row = {"part": part, "segment": segment} | encode_segment(doc_ids, ids)
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                piece = batch.slice(first, SLICE_ROWS)
                for doc, found in zip(piece["doc_id"].to_pylist(), encoder.encode(piece["text"])):
                    doc_ids.append(doc)
                    ids.append(np.append(found, np.uint32(end_id)))
                    held += len(ids[-1])
                    if held >= SEGMENT_IDS:
                        yield full()
                        segment, doc_ids, ids, held = segment + 1, [], [], 0
        if held:
            yield full()

    block = pa.struct([("ids", pa.int32()), ("word_start", pa.int64()), ("words", pa.int32()),
                       ("states", pa.binary()), ("crc32", pa.int64())])
    arrow = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("symbols", pa.binary()),
                       ("frequencies", pa.binary()), ("blocks", pa.list_(block)), ("words", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(encode, SEGMENT), "token-segments")


def read_documents(segments: DataFrame) -> DataFrame:
    """Per document doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                ids, lengths = decode_segment(row), np.asarray(row["lengths"])
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "part": row["part"], "segment": row["segment"], "doc_id": row["doc_ids"], "before": ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[b - n:b].tobytes()) for b, n in zip(ends, lengths)]})

    # Starts of segments from the sums of parts, then within each part: no task sorts all segments.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    earlier = lambda w: F.coalesce(F.sum("ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part_starts = parts.select("part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = stored(segments.select("part", "segment", F.col("n_ids").alias("ids")).join(part_starts, "part")
                    .select("part", "segment",
                            (F.col("part_start") + earlier(Window.partitionBy("part").orderBy("segment"))).alias("first")),
                    "segment-starts")
    found = segments.mapInPandas(decode, "part int, segment int, doc_id long, before long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["part", "segment"])
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the corpus' token files, read back from them.

    tokenizer: a tokenizers file; by default word_bpe_49k.json of the folder in TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return read_documents(write_segments(spark.read.parquet(f"{folder}/documents.parquet"), text))
