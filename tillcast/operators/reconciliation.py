"""Forecasts of a store and product hierarchy, adjusted so that all levels add up.

The levels are the total, regions, categories, pairs of both, and single series. Of all values that add up, the
adjusted ones have the least squared differences from the forecasts. Series of one pair all move by the same amount, so
the unknowns are the pairs' totals, and a day's system has as many equations as there are pairs of region and category.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Level of single series, and of pairs of region and category.
SERIES, PAIR = "series", "region_category"
_NODE = ["level", "region", "category", "ds"]


def least_squares(day: pd.DataFrame) -> pd.DataFrame:
    """Adjust one day's forecasts (level, region, category, ds, yhat_base, n).

    Rows of level 'series' hold the sum and number of a pair's series. Returns the same rows with ``yhat``, for
    'series' the amount to add to each of the pair's series.
    """
    groups = day[day["level"] != SERIES].set_index(["level", "region", "category"])["yhat_base"]
    pairs = day[day["level"] == SERIES].reset_index(drop=True)
    region, regions = pd.factorize(pairs["region"])
    category, categories = pd.factorize(pairs["category"])
    n, series = pairs["n"].to_numpy(float), pairs["yhat_base"].to_numpy()
    by_level = {level: groups[groups.index.get_level_values("level") == level] for level in ("total", "region", "category", PAIR)}
    of_region = by_level["region"].droplevel(["level", "category"]).loc[regions].to_numpy()
    of_category = by_level["category"].droplevel(["level", "region"]).loc[categories].to_numpy()
    of_pair = by_level[PAIR].droplevel("level").loc[pd.MultiIndex.from_frame(pairs[["region", "category"]])].to_numpy()

    def sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(region, x, len(regions)), np.bincount(category, x, len(categories))

    def system(x: np.ndarray) -> np.ndarray:
        in_region, in_category = sums(x)
        return x / n + x + in_region[region] + in_category[category] + x.sum()

    x = solve(system, series / n + of_pair + of_region[region] + of_category[category] + by_level["total"].iloc[0], series)
    in_region, in_category = sums(x)
    adjusted = pd.concat([
        pairs[["region", "category"]].assign(level=SERIES, yhat=(x - series) / n),
        pairs[["region", "category"]].assign(level=PAIR, yhat=x),
        pd.DataFrame({"level": "region", "region": regions, "category": None, "yhat": in_region}),
        pd.DataFrame({"level": "category", "region": None, "category": categories, "yhat": in_category}),
        pd.DataFrame({"level": ["total"], "region": None, "category": None, "yhat": x.sum()}),
    ])
    return adjusted.assign(ds=day["ds"].iloc[0])[[*_NODE, "yhat"]]


def solve(system, right: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Conjugate gradients: solve ``system(x) = right`` for a symmetric positive system, which is never written out."""
    rest = right - system(x)
    step, size = rest.copy(), rest @ rest
    for _ in range(10 * len(right) + 50):
        if size <= 1e-26 * (right @ right):
            break
        moved = system(step)
        length = size / (step @ moved)
        x, rest = x + length * step, rest - length * moved
        before, size = size, rest @ rest
        step = rest + size / before * step
    return x


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add ``yhat``, which adds up across levels, to forecasts (level, region, category, ds, yhat_base, ...).

    Every day's groups meet in one task; their number is that of regions and categories, not of series.
    """
    series = forecasts.where(F.col("level") == SERIES).groupBy(*_NODE).agg(F.sum("yhat_base").alias("yhat_base"), F.count("*").alias("n"))
    groups = forecasts.where(F.col("level") != SERIES).select(*_NODE, "yhat_base", F.lit(0).cast("long").alias("n"))
    adjusted = series.unionByName(groups).groupBy("ds").applyInPandas(least_squares, "level string, region string, category string, ds date, yhat double")
    a, f = adjusted.alias("a"), forecasts.alias("f")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"f.{c}")) for c in _NODE]
    yhat = F.when(F.col("f.level") == SERIES, F.col("yhat_base") + F.col("a.yhat")).otherwise(F.col("a.yhat"))
    return f.join(a, same).select("f.*", yhat.alias("yhat"))
