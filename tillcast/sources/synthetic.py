"""Seeded synthetic daily demand panel, generated as a distributed table.

One row per store, SKU and day t = 0..n_days-1. Each series draws an integer
level b in [20, 120). Per day: promo is 1 with probability 0.08; units =
b * (1 + 0.02 t/30 + 0.25 sin(2 pi t/7) + 0.35 sin(2 pi t/365) + 0.6 promo + e),
e ~ N(0, 0.12), floored at 0 and rounded half-to-even to a whole number;
avg_price = (10 + b/2 + N(0, 0.4)) * (0.85 on promotion days), rounded to
2 decimals. Draws are hashes of (seed, stream, series, t), so the table is
the same for any partitioning.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.draws import integers, normal, uniform


def synthetic_demand(spark: SparkSession, n_stores: int = 3, n_skus: int = 4, n_days: int = 540,
                     seed: int = 42, start: dt.date | str = "2021-01-01",
                     partitions: int | None = None) -> DataFrame:
    """The panel with columns store_id, sku_id, ds, t, units, avg_price, promo_touches."""
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    grid = spark.range(0, n_stores * n_skus * n_days, 1, partitions).select(
        (F.col("id") / F.lit(n_days)).cast("long").alias("series"),
        (F.col("id") % F.lit(n_days)).cast("int").alias("t"),
    )
    series = F.col("series")
    t = F.col("t")
    level = integers(seed, "level", 20, 120, series).cast("double")
    promo = F.when(uniform(seed, "promo", series, t) < F.lit(0.08), F.lit(1)).otherwise(F.lit(0))
    signal = (
        F.lit(1.0)
        + F.lit(0.02) * t / F.lit(30.0)
        + F.lit(0.25) * F.sin(F.lit(2 * math.pi) * t / F.lit(7.0))
        + F.lit(0.35) * F.sin(F.lit(2 * math.pi) * t / F.lit(365.0))
        + F.lit(0.6) * promo
        + normal(seed, "noise", series, t, sd=0.12)
    )
    units = F.bround(F.greatest(level * signal, F.lit(0.0)), 0)
    price = (F.lit(10.0) + level / F.lit(2.0) + normal(seed, "price", series, t, sd=0.4)) * F.when(
        promo == 1, F.lit(0.85)
    ).otherwise(F.lit(1.0))
    return grid.select(
        F.format_string("S%02d", (series / F.lit(n_skus)).cast("int")).alias("store_id"),
        F.format_string("K%03d", (series % F.lit(n_skus)).cast("int")).alias("sku_id"),
        F.date_add(F.lit(start), t).alias("ds"),
        t.alias("t"),
        units.cast("double").alias("units"),
        F.bround(price, 2).cast("double").alias("avg_price"),
        promo.cast("long").alias("promo_touches"),
    )
