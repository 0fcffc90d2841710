"""Estimate from a sample which hashed keys are heavy hitters that would skew a shuffle.

The list is used only for load balancing. Callers produce the same result regardless of which keys it contains.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

# Caps the list at 16 MB. Any key cut off by this limit has less than a millionth of the total weight.
_MOST_KEYS = 1_000_000


@dataclass(frozen=True)
class HeavyKeys:
    """Key hashes and their estimated weights. ``weights`` has one extra trailing entry, the default for unlisted keys."""

    keys: pd.Index
    weights: np.ndarray

    def weights_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated weight of each key, or zero if it is not listed."""
        return self.weights[self.keys.get_indexer(keys.view(np.int64))]


def heavy_keys(
    sampled: DataFrame, fraction: float, min_weight: int
) -> Broadcast[HeavyKeys]:
    """Broadcast the keys with an estimated total of at least ``min_weight``, given ``(key, weight)`` rows sampled at ``fraction``."""
    estimates = sampled.groupBy("key").agg(
        (F.sum("weight") / fraction).cast("long").alias("weight")
    )
    top_keys = (
        estimates.where(col("weight") >= min_weight)
        .orderBy(desc("weight"), "key")
        .limit(_MOST_KEYS)
    )
    keys, weights = (column.to_numpy() for column in top_keys.toArrow().columns)
    return sampled.sparkSession.sparkContext.broadcast(
        HeavyKeys(pd.Index(keys, np.int64), np.append(weights, 0))
    )
