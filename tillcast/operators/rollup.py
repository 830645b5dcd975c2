"""Date filters and daily aggregates over till lines.

The rollup groups by (store, SKU, day) with partial aggregation before the
shuffle, so a hot SKU that holds a large share of all lines is reduced to
one partial row per (map task, day) before any data moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import schema as S


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def lookback_bounds(as_of: dt.date | str, days: int) -> tuple[dt.date, dt.date]:
    """First and last sale day kept by a lookback of ``days`` before ``as_of``."""
    end = _as_date(as_of)
    return end - dt.timedelta(days=days), end


def sale_day_between(pos: DataFrame, first: dt.date, last: dt.date, col: str = "sale_date") -> DataFrame:
    """Keep lines whose sale day lies in [first, last], whatever the time of day.

    Written as a half-open timestamp range so the bounds reach the Parquet
    scan as pushed filters (row-group skipping on ``sale_date``).
    """
    lo = F.lit(first).cast("timestamp_ntz")
    hi = F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")
    return pos.where((F.col(col) >= lo) & (F.col(col) < hi))


def lookback_filter(pos: DataFrame, as_of: dt.date | str, days: int = S.LOOKBACK_DAYS) -> DataFrame:
    """Lines of the ``days + 1`` sale days ending at ``as_of``, both ends included."""
    first, last = lookback_bounds(as_of, days)
    return sale_day_between(pos, first, last)


def daily_rollup(sales: DataFrame, keys: tuple[str, ...] = S.KEYS) -> DataFrame:
    """One row per series and sale day with summed units, mean price, promo count.

    ``sales`` holds normalised lines (see ``sources.tables.sales_lines``). The
    price is a plain mean over lines, not weighted by units. NULLs are
    ignored; each value is NULL when all its inputs are.
    """
    return sales.groupBy(*keys, "ds").agg(
        F.sum("units_sold").alias("units"),
        F.avg("unit_price").alias("avg_price"),
        F.sum("promo_flag").cast("long").alias("promo_touches"),
    )


def daily_totals(sales: DataFrame) -> DataFrame:
    """Units per sale day over every series."""
    return sales.groupBy("ds").agg(F.sum("units_sold").alias("units"))


def daily_activity(daily: DataFrame) -> DataFrame:
    """Per day of a daily panel: total units and the number of active series."""
    return daily.groupBy("ds").agg(
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("n_series"),
    )
