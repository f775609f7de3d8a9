"""Least squares from moments that can be added up.

The means and the summed products of deviations of all columns are enough to fit a
linear model, and those of two sets of rows combine to those of both. So one pass
that groups rows by part gives a model for any choice of parts, such as all folds
but one. A group's moments are a few numbers per pair of columns, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Row count, means, and summed products of deviations from the means, of named columns."""

    columns: tuple[str, ...]
    n: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        gap = other.means - self.means
        means = self.means + gap * (other.n / n)
        products = self.products + other.products + np.outer(gap, gap) * (self.n * other.n / n)
        return Moments(self.columns, n, means, products)


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: dict[str, float]

    def prediction(self, inputs: dict[str, Column] | None = None) -> Column:
        """The model's value for a row; `inputs` replaces features by other columns."""
        total = F.lit(self.intercept)
        for name, weight in self.coefficients.items():
            total = total + F.lit(weight) * (inputs or {}).get(name, F.col(name)).cast("double")
        return total


def no_moments(columns: Iterable[str]) -> Moments:
    columns = tuple(columns)
    return Moments(columns, 0, np.zeros(len(columns)), np.zeros((len(columns), len(columns))))


def moments_by(data: DataFrame, columns: list[str], part: str | Column) -> dict[Any, Moments]:
    """Moments of the columns for every value of `part`, from one aggregation.

    No value may be missing. The number of parts must be small, since their
    moments reach the driver.
    """
    values = [F.col(c).cast("double") for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    part = F.col(part) if isinstance(part, str) else part
    rows = data.groupBy(part.alias("part")).agg(
        F.count("*").alias("n"), F.array(*[F.avg(v) for v in values]).alias("means"),
        F.array(*[F.covar_pop(values[i], values[j]) for i, j in pairs]).alias("shares"),
    ).collect()
    found = {}
    for row in rows:
        products = np.zeros((len(columns), len(columns)))
        for (i, j), share in zip(pairs, row.shares, strict=True):
            products[i, j] = products[j, i] = share * row.n
        found[row.part] = Moments(tuple(columns), row.n, np.array(row.means), products)
    return found


def fit(moments: Moments, features: list[str], label: str) -> LinearModel:
    """Least squares with an intercept and no penalty.

    Where several models fit equally well, features weigh as little as possible:
    a constant feature has no weight, and without rows every value is 0.
    """
    at = [moments.columns.index(f) for f in features]
    y = moments.columns.index(label)
    scale = np.sqrt(np.diag(moments.products)[at])
    scale[scale == 0] = 1.0
    system = moments.products[np.ix_(at, at)] / np.outer(scale, scale)
    weights = np.linalg.lstsq(system, moments.products[at, y] / scale, rcond=None)[0] / scale
    intercept = moments.means[y] - weights @ moments.means[at]
    return LinearModel(float(intercept), {f: float(w) for f, w in zip(features, weights, strict=True)})
