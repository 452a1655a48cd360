"""Alerts for hours with more negative documents than the day before leads one to expect."""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def at_least(k: np.ndarray, n: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Probability of ``k`` or more successes in ``n`` independent trials that succeed with probability ``q``.

    Terms are added outwards from ``k``, away from the mean, until they no longer matter; each follows from the
    one before. When ``k`` is below the mean, the other tail is summed and taken from one.
    """
    k, n, q = (np.asarray(v, float) for v in (k, n, q))
    upper = k > n * q
    at = np.where(upper, k, k - 1)  # the first term of the tail that is summed
    log_gamma = np.vectorize(lgamma, otypes=[float])
    inside = np.maximum(at, 0)
    term = np.exp(log_gamma(n + 1) - log_gamma(inside + 1) - log_gamma(n - inside + 1)
                  + inside * np.log(q) + (n - inside) * np.log1p(-q))
    term = np.where(at < 0, 0.0, term)
    total = term.copy()
    while np.any(term > total * 1e-17):
        up = (n - at) / np.maximum(at + 1, 1) * q / (1 - q)
        down = at / (n - at + 1) * (1 - q) / q
        term = term * np.where(upper, up, down)
        at = np.where(upper, np.minimum(at + 1, n), np.maximum(at - 1, 0))
        total += term
    return np.clip(np.where(upper, total, 1 - total), 0, 1)


def chance_of_at_least(k: Column, n: Column, q: Column) -> Column:
    """Column form of :func:`at_least`, for tables with one row per hour."""

    @F.pandas_udf("double")
    def chance(k: pd.Series, n: pd.Series, q: pd.Series) -> pd.Series:
        return pd.Series(at_least(k.to_numpy(), n.to_numpy(), q.to_numpy()))

    return chance(k, n, q)


def negative_hours(hourly: DataFrame, baseline_hours: int = 24, limit: float = 0.001) -> DataFrame:
    """Judge each hour of an index by the ``baseline_hours`` before it.

    ``hourly`` has ``index_name, hour, docs, negative``. The expected share of negative documents is that of the hours
    before, with one negative and one other document added; ``alert`` is set where so many negative ones have
    a chance below ``limit``. An index has one row per hour, so its window stays small at any number of documents.
    """
    number = F.floor(F.unix_seconds("hour") / 3600)
    before = Window.partitionBy("index_name").orderBy(number).rangeBetween(-baseline_hours, -1)
    based = hourly.select("index_name", "hour", "docs", "negative",
                          F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("base_docs"),
                          F.coalesce(F.sum("negative").over(before), F.lit(0)).alias("base_negative"))
    share = (F.col("base_negative") + 1) / (F.col("base_docs") + 2)
    return (based.withColumn("chance", chance_of_at_least(F.col("negative"), F.col("docs"), share))
            .withColumn("alert", F.col("chance") < limit))
