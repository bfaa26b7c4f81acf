"""Bounded labelled samples and the optimiser that the small numpy models share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The row's fold: CRC-32 of the id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def sample_rows(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """At most ``limit`` rows in a fixed random order of ``id``; reruns give the same rows."""
    return rows.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(limit)


class Adam:
    """Adam over a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            size = np.sqrt(self.second[k] / (1 - 0.999**self.step)) + 1e-8
            self.weights[k] -= (self.rate / (1 - 0.9**self.step) * self.first[k] / size).astype(self.weights[k].dtype)
