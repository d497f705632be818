"""Token files: a corpus as token ids, compressed by a range asymmetric numeral system.

A token folder holds three tables:

* ``frequencies``: how often each id occurs.  All blocks share the one static
  coding table that follows from it.
* ``blocks``: the ids of consecutive documents, in ascending order of their ids.
  A block is coded on its own, with its tokens dealt in turn to interleaved coders.
  Every few hundred steps a checkpoint keeps the coders' states, the place in the
  stream and a checksum, so that all parts of a block are decoded side by side.
* ``shards``: where the blocks of each writing task begin in the whole corpus.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.llm.pieces import PieceEncoder
from leadscope.llm.tables import work_folder
from leadscope.llm.words import text_slices

# Coding probabilities are multiples of 2**-PRECISION, so this bounds the vocabulary too.
PRECISION = 20
# A coder's state lies between LOW and LOW << 32.  It stays below 2**53, so that division in floating point is exact.
LOW = 1 << PRECISION
LANES = 64
# Steps between two checkpoints: 16,384 tokens, whose checkpoint takes 520 bytes.
STEPS = 256
# A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 16
# Blocks that a task codes side by side.
BLOCKS_AT_ONCE = 16
# Text that is encoded at once: the more of it, the fewer of its words are looked up again.
SLICE_BYTES = 8 << 20

_SPELLED = [*range(33, 127), *range(161, 173), *range(174, 256)]
# The letters that byte-level vocabularies write for the 256 bytes.
BYTE_LETTERS = {b: chr(b) for b in _SPELLED} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _SPELLED)
}


@lru_cache(2)
def tokenizer_encoder(definition: str) -> PieceEncoder:
    """Encoder for a byte-level tokenizer file; special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model, id_of = Tokenizer.from_str(definition).model, attrgetter("id")

    def encode(pre_tokens: list[str]) -> Iterator[bytes]:
        # No UTF-8 text has a byte 255, so it can stand between the pre-tokens.
        spelled = b"\xff".join(map(str.encode, pre_tokens)).decode("latin-1").translate(BYTE_LETTERS)
        for letters in spelled.split(BYTE_LETTERS[255]) if pre_tokens else []:
            yield array("I", map(id_of, model.tokenize(letters))).tobytes()

    return PieceEncoder(encode)


@dataclass
class CodingTable:
    """Share of the coding range, and its beginning, for every id; and the id at every place of the range."""

    share: np.ndarray
    begin: np.ndarray
    id_at: np.ndarray

    @classmethod
    def of(cls, ids: list[int], counts: list[int]) -> CodingTable:
        """Every id that occurs gets one place; the others are dealt out in proportion to the counts."""
        if len(ids) > 1 << PRECISION:
            raise ValueError(f"{len(ids)} different token ids; at most {1 << PRECISION} can be coded")
        free, total, seen = (1 << PRECISION) - len(ids), sum(counts), 0
        share, begin = (np.zeros(max(ids, default=-1) + 1, np.int64) for _ in range(2))
        at = 0
        for place, (i, n) in enumerate(sorted(zip(ids, counts, strict=True)), 1):
            seen += n
            end = place + seen * free // total
            begin[i], share[i] = at, end - at
            at = end
        return cls(share, begin, np.repeat(np.arange(len(share)), share))


def encode_blocks(blocks: list[np.ndarray], table: CodingTable) -> list[dict]:
    """Code each block of ids: ``words`` (the stream), and ``states``, ``places`` and ``checksums`` of its checkpoints.

    Coding runs from the last token to the first.  A step takes one token for
    every lane of every block that is long enough; longer blocks come first, so
    these are always the leading columns.
    """
    filler = np.argmax(table.share)
    order = sorted(range(len(blocks)), key=lambda b: -len(blocks[b]))
    steps = [-(-len(blocks[b]) // LANES) for b in order]
    ids = np.full((max(steps), len(blocks), LANES), filler)
    for column, b in enumerate(order):
        padded = np.full(steps[column] * LANES, filler)
        padded[: len(blocks[b])] = blocks[b]
        ids[: steps[column], column] = padded.reshape(-1, LANES)
    words, emitted = np.empty(ids.shape, np.uint32), np.zeros(ids.shape, bool)
    state = np.full((len(blocks), LANES), LOW)
    kept: list[list[np.ndarray]] = [[] for _ in blocks]
    width = 0
    for step in range(max(steps) - 1, -1, -1):
        while width < len(steps) and steps[width] > step:
            width += 1
        now = ids[step, :width]
        share, x = table.share[now], state[:width]
        full = x >= share << 32
        words[step, :width], emitted[step, :width] = x, full
        x = np.where(full, x >> 32, x)
        quotient = (x / share).astype(np.int64)
        state[:width] = x + quotient * (LOW - share) + table.begin[now]
        if step % STEPS == 0:
            for column in range(width):
                kept[column].append(state[column].copy())
    coded: list[dict] = [{}] * len(blocks)
    for column, b in enumerate(order):
        sent = emitted[: steps[column], column]
        before = np.concatenate(([0], np.cumsum(sent.sum(axis=1))))
        coded[b] = {
            "words": words[: steps[column], column][sent].tobytes(),
            "states": np.concatenate(kept[column][::-1]).tobytes(),
            "places": before[: steps[column] : STEPS].tolist(),
            "checksums": [zlib.crc32(blocks[b][a : a + STEPS * LANES].astype("<u4")) for a in range(0, len(blocks[b]), STEPS * LANES)],
        }
    return coded


def decode_blocks(coded: list[dict], table: CodingTable) -> list[np.ndarray]:
    """The ids of each block, from ``n_tokens`` and what ``encode_blocks`` returned; damaged blocks are an error."""
    parts = []
    base = 0
    for b, block in enumerate(coded):
        states = np.frombuffer(block["states"], np.int64).reshape(-1, LANES)
        for k, place in enumerate(block["places"]):
            n = min(STEPS * LANES, block["n_tokens"] - k * STEPS * LANES)
            parts.append((n, b, k, base + place, states[k]))
        base += len(block["words"]) // 4
    stream = np.frombuffer(b"".join(c["words"] for c in coded), np.uint32)
    parts.sort(key=lambda part: -part[0])
    steps = np.array([-(-part[0] // LANES) for part in parts])
    at, state = np.array([part[3] for part in parts]), np.stack([part[4] for part in parts])
    ids = np.zeros((len(parts), steps[0], LANES), np.uint32)
    for step in range(steps[0]):
        width = int(np.searchsorted(-steps, -step, "left"))
        x = state[:width]
        slot = x & (LOW - 1)
        found = table.id_at[slot]
        ids[:width, step] = found
        x = table.share[found] * (x >> PRECISION) + slot - table.begin[found]
        part, lane = np.nonzero(x < LOW)
        taken = np.bincount(part, minlength=width)
        place = np.arange(len(part)) + np.repeat(at[:width] - np.cumsum(taken) + taken, taken)
        x[part, lane] = x[part, lane] << 32 | stream[place]
        state[:width] = x
        at[:width] += taken
    blocks = [np.zeros(c["n_tokens"], np.uint32) for c in coded]
    for (n, b, k, _, _), part in zip(parts, ids, strict=True):
        part = part.reshape(-1)[:n]
        if zlib.crc32(part.astype("<u4")) != coded[b]["checksums"][k]:
            raise ValueError(f"damaged token block: checksum of part {k} differs")
        blocks[b][k * STEPS * LANES :][:n] = part
    return blocks


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id`` and ``ids``: the ids of the whole text and ``end_id``, as bytes of integers of ``kind``."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer_encoder(definition.value), np.array(end_id, "<u4").tobytes()
        for batch in text_slices(batches, size=SLICE_BYTES):
            found = encoder.encode(batch["text"])
            ids = [np.frombuffer(x + end, "<u4").astype(kind).tobytes() for x in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())]))


def id_counts(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each ``id`` occurs in ``tokens``, as ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                more = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts[ids])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


BLOCK_FIELDS = (
    "shard int, begin bigint, n_tokens int, lengths array<int>, words binary, states binary, "
    "places array<int>, checksums array<bigint>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the token ids of ``docs`` (``doc_id, text``), in ascending ``doc_id`` order, to a token folder.

    ``tokenizer`` is the text of a byte-level tokenizer file.  Each document ends
    with ``end_id``.  Null and empty texts have no other token.  Rows without
    ``doc_id`` come first; rows that share one follow each other, in an order
    that depends only on their tokens.  Each text is encoded once.
    """
    spark = docs.sparkSession
    vocabulary = max(end_id + 1, *json.loads(tokenizer)["model"]["vocab"].values())
    kind = "<u2" if vocabulary < 1 << 16 else "<u4"
    width = np.dtype(kind).itemsize
    with work_folder(spark, "token-files") as work:
        tokens = work.save(tokenised(docs, tokenizer, end_id, kind), "tokens")
        id_counts(tokens, kind).write.parquet(f"{path}/frequencies")
        known = spark.sparkContext.broadcast(coding_table(spark, path))
        id_type = tokens.schema["doc_id"].dataType

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, begin = TaskContext.get().partitionId(), 0
            waiting: list[tuple[list, list[bytes]]] = []
            doc_ids: list = []
            texts: list[bytes] = []
            size = 0

            def coded() -> pa.RecordBatch:
                nonlocal begin
                blocks = [np.frombuffer(b"".join(texts), kind) for _, texts in waiting]
                rows = []
                for (ids, texts), block, code in zip(waiting, blocks, encode_blocks(blocks, known.value), strict=True):
                    row = {"doc_ids": ids, "shard": shard, "begin": begin, "n_tokens": len(block)}
                    rows.append(row | {"lengths": [len(t) // width for t in texts]} | code)
                    begin += len(block)
                waiting.clear()
                return pa.RecordBatch.from_pylist(rows, schema)

            schema = None
            for batch in batches:
                schema = schema or pa.schema([
                    ("doc_ids", pa.list_(batch.schema.field("doc_id").type)), ("shard", pa.int32()), ("begin", pa.int64()),
                    ("n_tokens", pa.int32()), ("lengths", pa.list_(pa.int32())), ("words", pa.binary()),
                    ("states", pa.binary()), ("places", pa.list_(pa.int32())), ("checksums", pa.list_(pa.int64())),
                ])
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                    doc_ids.append(doc_id)
                    texts.append(ids.as_py())
                    size += len(texts[-1]) // width
                    if size >= BLOCK_TOKENS:
                        waiting.append((doc_ids, texts))
                        doc_ids, texts, size = [], [], 0
                        if sum(sum(map(len, t)) for _, t in waiting) >= width * BLOCKS_AT_ONCE * BLOCK_TOKENS:
                            yield coded()
            if texts:
                waiting.append((doc_ids, texts))
            if waiting:
                yield coded()

        tie = F.xxhash64("ids")
        ordered = tokens.orderBy(F.col("doc_id").asc_nulls_first(), tie, "ids")
        fields = T.StructType([T.StructField("doc_ids", T.ArrayType(id_type)), *T.StructType.fromDDL(BLOCK_FIELDS)])
        ordered.mapInArrow(encode, fields).write.parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()
    starts, total = [], 0
    for row in sorted(sizes):
        starts.append((row["shard"], total))
        total += row["n"]
    spark.createDataFrame(starts, "shard int, shard_start bigint").coalesce(1).write.parquet(f"{path}/shards")


def coding_table(spark: SparkSession, path: str) -> CodingTable:
    """The coding table of a token folder; it has one row per id of the vocabulary."""
    counts = spark.read.parquet(f"{path}/frequencies").collect()
    return CodingTable.of([r["id"] for r in counts], [r["n"] for r in counts])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document of a token folder.

    ``ids`` are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    known = spark.sparkContext.broadcast(coding_table(spark, path))
    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard")
    id_type = blocks.schema["doc_ids"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCKS_AT_ONCE):
                part = batch.slice(at, BLOCKS_AT_ONCE)
                rows = part.select(["n_tokens", "words", "states", "places", "checksums"]).to_pylist()
                doc_ids, lengths = part["doc_ids"].flatten(), part["lengths"].flatten().to_numpy()
                per_block = part["lengths"].value_lengths().to_numpy()
                ids = np.concatenate(decode_blocks(rows, known.value)).astype("<u4")
                ends = np.cumsum(lengths)
                first = np.concatenate(([0], np.cumsum(part["n_tokens"].to_numpy())))[:-1]
                begin = part["begin"].to_numpy() + part["shard_start"].to_numpy() - first
                starts = np.repeat(begin, per_block) + ends - lengths
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(np.concatenate(([0], 4 * ends)).astype(np.int64)), pa.py_buffer(ids)]
                )
                columns = [doc_ids, pa.array(starts), pa.array(lengths, pa.int64()), data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    fields = "start bigint, n_tokens bigint, ids binary"
    return blocks.mapInArrow(decode, T.StructType([T.StructField("doc_id", id_type), *T.StructType.fromDDL(fields)]))
