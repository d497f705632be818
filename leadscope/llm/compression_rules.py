"""Quality rules from compression: repetitive text packs too well, noise hardly packs at all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from leadscope.llm.words import IS_SPACE, SpanHash, split_words, text_slices

# Text bytes from which a row holds, then the least and greatest ratio of text to compressed size.
# Compression gains with length, so each length has a band of its own; prose lies well inside.
DOCUMENT_BANDS = (
    (0, 0.0, 2.8),
    (512, 1.08, 3.2),
    (2_048, 1.2, 3.8),
    (8_192, 1.3, 4.5),
    (65_536, 1.4, 5.5),
)
CHUNK_BYTES = 4_096
CHUNK_BAND = (1.25, 4.2)
MAX_BAD_CHUNKS = 0.3
MIN_WORDS = 50
MAX_REPEATED = 0.5

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, ratio double, bad_chunks double"
)
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def compression_ratio(packer: zstandard.ZstdCompressor, data: bytes) -> float:
    return len(data) / len(packer.compress(data)) if data else 1.0


def chunks_of(text: bytes) -> list[bytes]:
    """Full chunks that cover the whole text, the last one overlapping if need be; a shorter text has none."""
    last = len(text) - CHUNK_BYTES
    return [text[at : at + CHUNK_BYTES] for at in [*range(0, last, CHUNK_BYTES), last]] if last >= 0 else []


def in_band(size: int, ratio: float) -> bool:
    _, low, high = [band for band in DOCUMENT_BANDS if size >= band[0]][-1]
    return low <= ratio <= high


def repeated_words(words, size: int = 3) -> np.ndarray:
    """Per text, the words covered by windows of ``size`` words that the text holds at least twice."""
    at = words.windows(size)
    row = words.row
    value = SpanHash(words.hashes())(at, at + size) + row[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    _, inverse, counts = np.unique(value, return_inverse=True, return_counts=True)
    covered = np.zeros(len(row), bool)
    again = at[counts[inverse] > 1]
    for shift in range(size):
        covered[again + shift] = True
    return np.bincount(row[covered], minlength=len(words.counts))


def duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        data, offsets = words.data, words.offsets

        def total(flags: np.ndarray, offsets=offsets) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])

        n_words, repeated = words.counts, repeated_words(words)
        failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED * n_words)
        ratios, bad, kept, dup_lines = [], [], [], []
        for i in range(batch.num_rows):
            text = data[offsets[i] : offsets[i + 1]].tobytes()
            dup_lines.append(duplicate_lines(text))
            ratio = compression_ratio(packer, text)
            chunks = chunks_of(text)
            outside = sum(not CHUNK_BAND[0] <= compression_ratio(packer, c) <= CHUNK_BAND[1] for c in chunks)
            ratios.append(ratio)
            bad.append(outside / len(chunks) if chunks else 0.0)
            kept.append(not failed[i] and in_band(len(text), ratio) and bad[-1] <= MAX_BAD_CHUNKS)
        columns = [
            batch["doc_id"].cast(pa.int64()),
            n_words.astype(np.int64),
            total(~IS_SPACE[data] & ((data & 0xC0) != 0x80)),
            total(_IS_SYMBOL[data]),
            pa.array(dup_lines, pa.int64()),
            repeated.astype(np.int64),
            failed,
            pa.array(kept, pa.bool_()),
            pa.array(ratios, pa.float64()),
            pa.array(bad, pa.float64()),
        ]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)


def assess_documents(docs: DataFrame) -> DataFrame:
    """Word statistics, compression ratios and the verdict ``kept`` of every document.

    A document stays if it has at least 50 words, no more than half of them in
    repeated three-word windows, a whole-text ratio inside the band of its
    length, and at most 30% of its full 4 KiB chunks outside the chunk band.
    Null and empty texts have no words and go; repeated rows are judged alike.
    One pass, no shuffle.
    """
    return docs.select("doc_id", "text").mapInArrow(assess, SCHEMA)


def keep_compressible(docs: DataFrame) -> DataFrame:
    """The documents that pass ``assess_documents``, with all their columns unchanged."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for verdict in assess(iter([batch.select(["doc_id", "text"])])):
                yield batch.filter(verdict["kept"])

    return docs.mapInArrow(passing, docs.schema)
