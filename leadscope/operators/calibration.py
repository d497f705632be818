"""Isotonic calibration: the non-decreasing function of the score that lies closest to the labels.

It is constant on pools of neighbouring scores, with each pool's lead rate as its
value, and the rate rises from pool to pool.  Every range of scores is pooled where
it lies; what is left is pooled once more.  Few pools can be left: their rates are
different fractions, and n labels have room for only about n**(2/3) of these.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Pool = tuple[float, int, int]


def pooled(parts: Iterable[Pool]) -> list[Pool]:
    """Join neighbouring (lowest score, rows, leads) in score order until lead rates rise strictly."""
    pools: list[Pool] = []
    for low, rows, leads in parts:
        while pools and pools[-1][2] * rows >= leads * pools[-1][1]:
            before = pools.pop()
            low, rows, leads = before[0], rows + before[1], leads + before[2]
        pools.append((low, rows, leads))
    return pools


def pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool one range of sorted scores; batch by batch, so that only pools are kept."""
    pools: list[Pool] = []
    for batch in batches:
        pools = pooled([*pools, *zip(batch["score"].tolist(), batch["n"].tolist(), batch["leads"].tolist(), strict=True)])
    yield pd.DataFrame(pools, columns=["score", "n", "leads"])


def calibrate(scored: DataFrame) -> DataFrame:
    """Add ``lead_probability`` to rows with ``score`` and ``label`` (0 or 1).

    Equal scores get equal probabilities, and a higher score never gets a lower
    one.  Over all rows the probabilities average to the share of label 1.
    """
    counts = scored.groupBy("score").agg(F.count("*").alias("n"), F.sum("label").cast("bigint").alias("leads"))
    ranges = counts.orderBy("score").mapInPandas(pool_ranges, "score double, n bigint, leads bigint")
    pools = pooled(sorted((r["score"], r["n"], r["leads"]) for r in ranges.collect()))
    lows, rates = np.array([p[0] for p in pools]), np.array([p[2] / p[1] for p in pools])
    known = scored.sparkSession.sparkContext.broadcast((lows, rates))

    @F.pandas_udf("double")
    def lead_probability(score: pd.Series) -> pd.Series:
        lows, rates = known.value
        return pd.Series(rates[np.searchsorted(lows, score.to_numpy(), "right") - 1])

    return scored.withColumn("lead_probability", lead_probability("score"))
