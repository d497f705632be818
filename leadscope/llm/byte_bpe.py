"""Byte-level BPE encoding and decoding from a public rank file."""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate, batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from leadscope.llm.pieces import PieceEncoder, grouped
from leadscope.llm.words import text_slices

# Token ids that are decoded at once.
DECODED_AT_ONCE = 1 << 18
# Text that is encoded at once: the more of it, the fewer of its words are looked up again.
SLICE_BYTES = 2 << 20
# Pre-tokens that a worker remembers; merging others again costs little.
REMEMBERED = 300_000
# Pre-tokens of up to this many bytes are merged side by side; that takes a pass for each merge of the longest.
SHORT = 64
# Pre-tokens that are merged side by side, so that the work arrays stay small.
MERGED_AT_ONCE = 20_000
# Stands for the end of a pre-token, and for the rank of two parts that don't merge.
NONE = 1 << 30


class RankQueue:
    """Places waiting to merge, in a bucket per merge rank.

    Bitmap words of 256 bits mark the ranks whose buckets hold something, and the
    bitmap ``top`` marks the words that aren't zero.  Two find-first-set steps
    lead to the lowest rank, however many places wait.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * ((n_ranks >> 8) + 1)
        self.top = 0

    def push(self, rank: int, place: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(place)
            return
        self.buckets[rank] = [place]
        self.mark(rank)

    def mark(self, rank: int) -> None:
        high = rank >> 8
        self.top |= 1 << high
        self.words[high] |= 1 << (rank & 255)

    def fill(self, ranks: list[int | None]) -> None:
        """Start with every place that has a rank; call it only while the queue is empty."""
        buckets = defaultdict(list)
        for place, rank in enumerate(ranks):
            if rank is not None:
                buckets[rank].append(place)
        self.buckets = dict(buckets)
        for rank in buckets:
            self.mark(rank)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its places; call it only while ``top`` isn't zero."""
        high = (self.top & -self.top).bit_length() - 1
        word = self.words[high]
        rank = (high << 8) + (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.top &= self.top - 1
        return rank, self.buckets.pop(rank)


class ByteBPE:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())
        self.part_of = np.array([self.ranks.get(bytes((b,)), NONE) for b in range(255)] + [NONE])
        self.byte_pairs = [self.ranks.get(bytes((a, b))) for a in range(256) for b in range(256)]
        self.queue = RankQueue(len(self.tokens))
        self.encode = PieceEncoder(self.encode_pre_tokens, REMEMBERED).encode

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of parts that merge, in order, as one number each; and the ranks of what they become."""
        halves = ((self.ranks.get(t[:i]), self.ranks.get(t[i:]), rank) for t, rank in self.ranks.items() for i in range(1, len(t)))
        found = np.fromiter((x for x in halves if None not in x), np.dtype((np.int64, 3)))
        pair = found[:, 0] << 32 | found[:, 1]
        order = np.argsort(pair)
        return np.append(pair[order], NONE << 32), np.append(found[order, 2], NONE)

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[bytes]:
        """Ids of each pre-token: its own, if it has one, or else those of its merged parts."""
        pieces = [p.encode() for p in pre_tokens]
        rest = [p for p in pieces if p not in self.ranks]
        short = chain.from_iterable(map(self.merge_short, batched([p for p in rest if len(p) <= SHORT], MERGED_AT_ONCE)))
        long = iter(self.merge([p for p in rest if len(p) > SHORT]))
        return [self.ranks[p].to_bytes(4, "little") if p in self.ranks else next(short if len(p) <= SHORT else long) for p in pieces]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each left part joined with the right one."""
        pair = left << 32 | right
        pairs, ranks = self.pairs
        place = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
        return np.where(pairs[place] == pair, ranks[place], NONE)

    def merge_short(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Same as ``merge``, with one merge in every piece at a time: that of the lowest rank, leftmost among equals.

        No UTF-8 text has a byte 255, so it can end the pieces.
        """
        parts = self.part_of[np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8)]
        merged, at = parts.copy(), np.arange(len(parts))
        rank = self.ranks_of(parts, np.roll(parts, -1))
        while len(parts):
            starts = np.concatenate(([0], np.flatnonzero(parts == NONE)[:-1] + 1))
            lowest = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            unfinished = lowest >> 32 < NONE
            hit = lowest[unfinished] & 0xFFFFFFFF
            parts[hit] = merged[at[hit]] = rank[hit]
            merged[at[hit + 1]] = -1
            left = np.repeat(unfinished, np.diff(starts, append=len(parts)))
            left[hit + 1] = False
            hit = np.cumsum(left)[hit] - 1
            parts, at, rank = parts[left], at[left], rank[left]
            for place in (hit - 1, hit):
                rank[place] = self.ranks_of(parts[place], parts[place + 1])
        ids = merged[merged >= 0].astype("<u4")
        ends = np.flatnonzero(ids == NONE).tolist()
        return [ids[a + 1 : b].tobytes() for a, b in pairwise([-1, *ends])]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge adjacent parts of each piece, lowest rank first and leftmost among equals, until no pair has a rank.

        All pieces wait in one queue, so that one step serves every place of a rank.
        A part is known by its first byte, and ``after`` and ``before`` link it to its
        neighbours.  ``pair[i]`` is the rank of part ``i`` joined with the next; queue
        entries that no longer agree with it are stale.
        """
        if not pieces:
            return []
        data, rank_of, queue = b"".join(pieces), self.ranks.get, self.queue
        push, n = queue.push, len(data)
        ends = list(accumulate(map(len, pieces)))
        closed = bytearray(n + 1)
        for end in ends:
            closed[end] = 1
        after, before = list(range(1, n + 2)), list(range(-1, n))
        of_bytes = self.byte_pairs
        pair = [None if shut else of_bytes[a << 8 | b] for a, b, shut in zip(data, data[1:] + b" ", closed[1:], strict=True)]
        queue.fill(pair)
        while queue.top:
            rank, places = queue.pop()
            places.sort()
            for k, i in enumerate(places):
                if pair[i] != rank:
                    continue
                gone = after[i]
                end = after[i] = after[gone]
                before[end] = i
                pair[gone] = pair[i] = None
                lowest = rank
                if not closed[end]:
                    new = pair[i] = rank_of(data[i : after[end]])
                    if new is not None:
                        push(new, i)
                        lowest = min(lowest, new)
                if i and not closed[i]:
                    left = before[i]
                    new = pair[left] = rank_of(data[left:end])
                    if new is not None:
                        push(new, left)
                        lowest = min(lowest, new)
                if lowest < rank:
                    for place in places[k + 1 :]:
                        push(rank, place)
                    break
        ids, i = [], 0
        for end in ends:
            parts = array("I")
            while i < end:
                parts.append(self.ranks[data[i : after[i]]])
                i = after[i]
            ids.append(parts.tobytes())
        return ids

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; none for null."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("token ids outside the vocabulary")
        return grouped(tokens, np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0)))))


@lru_cache(2)
def byte_bpe(rank_file: bytes) -> ByteBPE:
    """One coder per worker process, so that pre-tokens stay remembered from task to task."""
    return ByteBPE(rank_file)


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in names), values], [*names, name])


def extended(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in docs.schema if f.name != name), T.StructField(name, kind)])


def list_slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces with about ``most`` list entries in ``column``; a longer list forms a piece of its own."""
    for batch in batches:
        sizes = np.asarray(batch[column].value_lengths().fill_null(0))
        before = np.concatenate(([0], np.cumsum(sizes)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(before, before[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``docs`` with ``tokens``, the ids of the whole text; null and empty texts have none.

    The rank file is read where the job is started and shipped to the workers.
    A column already named ``tokens`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(ranks.value)
        for batch in text_slices(batches, size=SLICE_BYTES):
            tokens = coder.encode(batch["text"])
            ends = np.cumsum([0, *map(len, tokens)]) // 4
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(tokens))])
            yield with_column(batch, "tokens", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids))

    return docs.mapInArrow(encode, extended(docs, "tokens", T.ArrayType(T.IntegerType())))


def decode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that ``tokens`` stand for; null tokens give no bytes.

    Any id list can be decoded, so the bytes need not be valid UTF-8.  An id
    outside the vocabulary is an error.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(ranks.value)
        for batch in list_slices(batches, "tokens", DECODED_AT_ONCE):
            yield with_column(batch, "decoded", coder.decode(batch["tokens"]).cast(pa.binary()))

    return docs.mapInArrow(decode, extended(docs, "decoded", T.BinaryType()))
