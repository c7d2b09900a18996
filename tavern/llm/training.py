"""Bounded training samples for text classifiers, and a small network trainer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column, folds: int) -> Column:
    """A document's fold, from its identifier alone; null for a null identifier."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def sampled(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones in every run: those with the smallest hashes."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(most)


class Adam:
    """Gradient steps with per-weight scaling."""

    def __init__(self, shapes: list[tuple[int, ...]], rate: float) -> None:
        self.rate, self.t = rate, 0
        self.m, self.v = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]

    def step(self, weights: list[np.ndarray], slopes: list[np.ndarray]) -> None:
        self.t += 1
        for w, g, m, v in zip(weights, slopes, self.m, self.v):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9**self.t)) / (np.sqrt(v / (1 - 0.999**self.t)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
