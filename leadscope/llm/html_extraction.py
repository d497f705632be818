"""Main text of web pages by a linear-chain conditional random field over DOM leaf blocks.

Each block has features of its ancestors (element names, and words of their
classes, ids and roles) and of its text.  The field is trained on labelled pages
by gradient ascent with exact marginals, and each page is decoded by Viterbi.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.labelled_pages import labelled_pages
from leadscope.llm.page_blocks import Block, leaf_blocks
from leadscope.llm.words import text_slices

TRAINING_PAGES = 800
STEPS = 150
PENALTY = 0.005


def features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    n = len(block.text.split())
    found = [f"in {name}" for name in block.around]
    found.append(f"words {min(n.bit_length(), 7)}")
    found.append(f"linked {round(block.linked * 3)}")
    found.append("sentence" if block.text[-1] in ".!?…。\"'”»" else "no sentence")
    return found


@dataclass
class Field:
    """Score of the label "article" for each feature, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    bias: float
    moves: list[list[float]]

    def article_blocks(self, blocks: list[Block]) -> list[bool]:
        """Most likely labelling of a page's blocks."""
        score, back = (0.0, 0.0), []
        for i, block in enumerate(blocks):
            gain = self.bias + sum(self.weights.get(name, 0.0) for name in features(block))
            if not i:
                score = (0.0, gain)
                continue
            ways = [[score[a] + self.moves[a][b] for a in (0, 1)] for b in (0, 1)]
            back.append([int(way[1] > way[0]) for way in ways])
            score = (max(ways[0]), max(ways[1]) + gain)
        label = int(score[1] > score[0])
        labels = [label]
        for choice in reversed(back):
            label = choice[label]
            labels.append(label)
        return [bool(x) for x in reversed(labels)][: len(blocks)]


def log_add(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)


def marginals(gains: np.ndarray, moves: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 at each block and of each neighbouring label pair, for padded pages at once."""
    pages, length = gains.shape
    own = np.stack([np.zeros_like(gains), gains], axis=2)
    forward, backward = np.zeros((length, pages, 2)), np.zeros((length, pages, 2))
    forward[0] = own[:, 0]
    for t in range(1, length):
        step = log_add(forward[t - 1][:, :, None] + moves, 1) + own[:, t]
        forward[t] = np.where(inside[:, t, None], step, forward[t - 1])
    for t in range(length - 2, -1, -1):
        step = log_add(moves + (own[:, t + 1] + backward[t + 1])[:, None, :], 2)
        backward[t] = np.where(inside[:, t + 1, None], step, 0)
    total = log_add(forward[-1], 1)
    single = np.exp(forward + backward - total[None, :, None])[:, :, 1].T * inside
    pairs = np.zeros((2, 2))
    for t in range(1, length):
        joint = forward[t - 1][:, :, None] + moves + (own[:, t] + backward[t])[:, None, :] - total[:, None, None]
        pairs += np.exp(joint[inside[:, t]]).sum(axis=0)
    return single, pairs


def train_field(pages: list[tuple[str, set[str]]]) -> Field:
    """Fit the field to pages with known article blocks."""
    parsed = [(blocks, [b.text in main for b in blocks]) for html, main in pages if (blocks := leaf_blocks(html))]
    length = max(len(blocks) for blocks, _ in parsed)
    names: dict[str, int] = {}
    at, feature = [], []
    truth, inside = np.zeros((len(parsed), length)), np.zeros((len(parsed), length), bool)
    for page, (blocks, labels) in enumerate(parsed):
        inside[page, : len(blocks)], truth[page, : len(blocks)] = True, labels
        for t, block in enumerate(blocks):
            for name in ["", *features(block)]:
                at.append(page * length + t)
                feature.append(names.setdefault(name, len(names)))
    place, feature = np.array(at), np.array(feature)
    steps = truth.astype(int)
    seen = np.zeros((2, 2))
    np.add.at(seen, (steps[:, :-1][inside[:, 1:]], steps[:, 1:][inside[:, 1:]]), 1)
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    squares, move_squares = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(STEPS):
        gains = np.bincount(place, weights[feature], truth.size).reshape(truth.shape)
        single, pairs = marginals(gains, moves, inside)
        slope = np.bincount(feature, (truth - single).ravel()[place], len(names)) - PENALTY * len(parsed) * weights / 10
        move_slope = seen - pairs - PENALTY * len(parsed) * moves / 10
        squares, move_squares = squares + slope**2, move_squares + move_slope**2
        weights, moves = weights + 0.5 * slope / np.sqrt(squares), moves + 0.5 * move_slope / np.sqrt(move_squares)
    values = {name: float(weights[i]) for name, i in names.items()}
    return Field(values, values.pop(""), moves.tolist())


@lru_cache(1)
def trained_field() -> Field:
    return train_field(labelled_pages(TRAINING_PAGES))


def main_text(html: str, field: Field) -> str:
    blocks = leaf_blocks(html)
    return " ".join(b.text for b, chosen in zip(blocks, field.article_blocks(blocks), strict=True) if chosen) if blocks else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (which has ``html``): the article without its surroundings.

    Blocks keep page order and are joined by one space.  Null and empty pages,
    and pages without an article, give an empty text.
    """
    model = pages.sparkSession.sparkContext.broadcast(trained_field())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(html or "", model.value) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string"
    )
