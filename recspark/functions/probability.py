"""Quantiles and tail probabilities that Spark has no function for, over whole columns at once."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_SMALL, _TINY = 1e-16, 1e-300
_log_gamma = np.frompyfunc(math.lgamma, 1, 1)


def _lgamma(values: np.ndarray) -> np.ndarray:
    return _log_gamma(values).astype(np.float64)


def _fraction(first: np.ndarray, terms) -> np.ndarray:
    """A continued fraction ``first + a1 / (b1 + a2 / (b2 + ...))`` by Lentz's method; ``terms(k)`` gives a and b."""
    value = np.where(first == 0, _TINY, first)
    upper, lower = value.copy(), np.zeros_like(value)
    k = 0
    while True:
        k += 1
        a, b = terms(k)
        lower, upper = b + a * lower, b + a / upper
        lower = 1 / np.where(lower == 0, _TINY, lower)
        upper = np.where(upper == 0, _TINY, upper)
        value = value * upper * lower
        if (np.abs(upper * lower - 1) < 4 * _SMALL).all() or k > 100_000:
            return value


def gamma_tails(shape: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances that a gamma variable (rate 1) lies below and above ``x``; the smaller one is precise."""
    weight = np.exp(shape * np.log(x) - x - _lgamma(shape))
    below = np.zeros(len(x))
    low = x < shape + 1
    if low.any():
        a, own = shape[low], x[low]
        term = total = 1 / a
        k = 0
        while (term > _SMALL * total).any():
            k += 1
            term = term * own / (a + k)
            total = total + term
        below[low] = weight[low] * total
    above = 1 - below
    if not low.all():
        a, own = shape[~low], x[~low]
        above[~low] = weight[~low] / _fraction(own + 1 - a, lambda k: (k * (a - k), own + 2 * k + 1 - a))
        below[~low] = 1 - above[~low]
    return below, above


def gamma_quantiles(shape: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The value below which a gamma variable (rate 1) lies with chance ``u``, strictly between 0 and 1."""
    lower = u < 0.5
    target = np.where(lower, u, 1 - u)
    low, high = np.zeros(len(u)), shape + 50 + 15 * np.sqrt(shape)
    x = shape.astype(np.float64)
    for _ in range(200):
        below, above = gamma_tails(shape, x)
        tail = np.maximum(np.where(lower, below, above), _TINY)
        gap = np.log(tail / target)
        too_high = np.where(lower, gap > 0, gap < 0)
        low, high = np.where(too_high, low, x), np.where(too_high, x, high)
        slope = np.exp((shape - 1) * np.log(x) - x - _lgamma(shape)) / tail
        after = x - gap / np.maximum(slope, _TINY) * np.where(lower, 1, -1)
        # Where a step leaves the range in which the value must lie, halve the range instead.
        after = np.where((after > low) & (after < high), after, (low + high) / 2)
        done = np.abs(after - x) <= 1e-14 * x
        x = after
        if done.all():
            break
    return x


def binomial_tails(least: np.ndarray, trials: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The chance of ``least`` successes (1 or more) at least."""
    result = np.ones(len(least))
    open_ = chance < 1
    a, b, p = least[open_].astype(float), (trials - least + 1)[open_].astype(float), chance[open_]
    weight = np.exp(_lgamma(a + b) - _lgamma(a) - _lgamma(b) + a * np.log(p) + b * np.log1p(-p))
    swap = p > (a + 1) / (a + b + 2)
    a, b, p = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - p, p)

    def terms(k: int) -> tuple[np.ndarray, np.ndarray]:
        half = k // 2
        if k % 2:
            return -(a + half) * (a + b + half) * p / ((a + 2 * half) * (a + 2 * half + 1)), np.ones(len(a))
        return half * (b - half) * p / ((a + 2 * half - 1) * (a + 2 * half)), np.ones(len(a))

    part = weight / a / _fraction(np.ones(len(a)), terms) if len(a) else weight
    result[open_] = np.where(swap, 1 - part, part)
    return result.clip(0, 1)


@F.pandas_udf(DoubleType())
def _gamma_quantile(shape: pd.Series, u: pd.Series) -> pd.Series:
    return pd.Series(gamma_quantiles(shape.to_numpy(np.float64), u.to_numpy(np.float64)))


@F.pandas_udf(DoubleType())
def _binomial_tail(least: pd.Series, trials: pd.Series, chance: pd.Series) -> pd.Series:
    return pd.Series(binomial_tails(least.to_numpy(), trials.to_numpy(), chance.to_numpy(np.float64)))


def gamma_quantile(shape: Column, rate: Column, u: Column) -> Column:
    """The ``u``-quantile of a gamma distribution."""
    return _gamma_quantile(shape.cast("double"), u) / rate


def binomial_tail(least: Column, trials: Column, chance: Column) -> Column:
    """The chance of ``least`` successes or more in independent trials."""
    return _binomial_tail(least.cast("long"), trials.cast("long"), chance)
