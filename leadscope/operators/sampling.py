"""Class rebalancing and the train/holdout split.

Copy counts and split sides come from MD5 hashes of the row key, so they
do not depend on partitioning, row order or cluster size; no row ever has
to meet another row to be sampled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions import hash_uniform

NEGATIVE_RATE = 0.5
POSITIVE_SHARE = 0.5
TRAIN_SHARE = 0.8
SEED = 1


class NoPositivesError(ValueError):
    """Raised when the examples hold no lead at all, so rates are undefined."""


def class_counts(examples: DataFrame) -> tuple[int, int]:
    """(examples, positives): one global aggregate with partial sums per task."""
    row = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
    return int(row["n"]), int(row["p"] or 0)


def class_rates(n: int, p: int) -> tuple[float, float]:
    """Resampling rates: floor(n / p) * 0.5 for leads, 0.5 for the rest."""
    if p == 0:
        raise NoPositivesError("no example has label 1; cannot derive the lead resampling rate")
    return (n // p) * POSITIVE_SHARE, NEGATIVE_RATE


def _rate(positive_rate: float, negative_rate: float) -> F.Column:
    return F.when(F.col("label") == 1, F.lit(float(positive_rate))).otherwise(F.lit(float(negative_rate)))


def rebalance_classes(
    examples: DataFrame, positive_rate: float, negative_rate: float, seed: int = SEED
) -> DataFrame:
    """Hash-based copy counts: floor(rate) + (u < frac(rate)), rows with 0 copies dropped.

    u comes from key 'sample|seed|user_id|metro_id'; the expected number of
    copies equals the rate, as with sampling with replacement.
    """
    rate = _rate(positive_rate, negative_rate)
    u = hash_uniform(F.lit("sample"), F.lit(str(seed)), F.col("user_id"), F.col("metro_id"))
    copies = (F.floor(rate) + (u < rate - F.floor(rate)).cast("int")).cast("int")
    return examples.withColumn("copies", copies).where(F.col("copies") >= 1)


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """First count of the table, and the chance of each count or a smaller one.

    The table spans 12 standard deviations to either side of the mean; what lies
    outside is below double precision.
    """
    reach = 12 * math.sqrt(rate) + 30
    low = max(0, int(rate - reach))
    counts = np.arange(low, int(rate + reach) + 1)
    logs = counts * math.log(rate) - rate - np.array([math.lgamma(k + 1) for k in counts]) if rate > 0 else -np.inf * counts
    return low, np.cumsum(np.exp(logs)) if rate > 0 else np.ones(len(counts))


def poisson_copies(rate: float, u: F.Column) -> F.Column:
    """Poisson draw of mean ``rate`` for a uniform ``u``, by binary search in the table."""
    low, below = poisson_table(rate)

    @F.pandas_udf("int")
    def draw(u: pd.Series) -> pd.Series:
        return pd.Series(low + np.searchsorted(below, u.to_numpy()), dtype="int32")

    return draw(u)


def rebalance_classes_sampled(
    examples: DataFrame, positive_rate: float, negative_rate: float, seed: int = SEED
) -> DataFrame:
    """Copy counts drawn from Poisson(rate), as sampling with replacement does.

    The uniform behind each draw is hashed from the row key and the seed, so
    a seed repeats its result on any partitioning and different seeds differ.
    """
    u = hash_uniform(F.lit("poisson"), F.lit(str(seed)), F.col("user_id"), F.col("metro_id"))
    copies = F.when(F.col("label") == 1, poisson_copies(positive_rate, u)).otherwise(poisson_copies(negative_rate, u))
    return examples.withColumn("copies", copies).where(F.col("copies") >= 1)


def train_test_split(rebalanced: DataFrame, seed: int = SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split``: 'train' when hash('split|seed|user_id') < train_share, else 'test'.

    All rows of one visitor, in any metro, and all copies of a row land on
    the same side, so the holdout never shares a visitor with training.
    """
    u = hash_uniform(F.lit("split"), F.lit(str(seed)), F.col("user_id"))
    return rebalanced.withColumn("split", F.when(u < F.lit(train_share), "train").otherwise("test"))
