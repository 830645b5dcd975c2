"""Per-series window features and labels over a daily panel.

All frames count rows, not days, and calendar gaps are not filled. Every
window here shares one ``partitionBy(keys).orderBy(ds)`` specification, so
lags, trailing means and labels are computed from a single sort of each
series. A series holds at most one row per calendar day, so a window
partition is bounded by the length of the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast import schema as S


def series_window(keys: tuple[str, ...] = S.KEYS, order: str = "ds") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def lag_columns(value: str = "units", steps: tuple[int, ...] = S.LAG_STEPS,
                keys: tuple[str, ...] = S.KEYS) -> list[Column]:
    """``<value>_lag_k``: the value k rows earlier in the series."""
    w = series_window(keys)
    return [F.lag(value, k).over(w).alias(f"{value}_lag_{k}") for k in steps]


def trailing_mean_columns(value: str = "units", windows: tuple[int, ...] = S.MA_WINDOWS,
                          names: tuple[int, ...] = S.MA_WINDOWS,
                          keys: tuple[str, ...] = S.KEYS) -> list[Column]:
    """Mean of the non-NULL values of the previous n rows, current row excluded.

    ``names`` gives the suffix of each column, so the SQL file's 6- and
    27-row means can keep the ``_7`` and ``_28`` names.
    """
    w = series_window(keys)
    return [
        F.avg(value).over(w.rowsBetween(-n, -1)).alias(f"{value}_ma_{name}")
        for n, name in zip(windows, names)
    ]


def add_lags(daily: DataFrame, steps: tuple[int, ...] = S.LAG_STEPS,
             keys: tuple[str, ...] = S.KEYS) -> DataFrame:
    return daily.select("*", *lag_columns("units", steps, keys))


def add_trailing_means(daily: DataFrame, windows: tuple[int, ...] = S.MA_WINDOWS,
                       names: tuple[int, ...] = S.MA_WINDOWS,
                       keys: tuple[str, ...] = S.KEYS) -> DataFrame:
    return daily.select("*", *trailing_mean_columns("units", windows, names, keys))


def warmup_filter(df: DataFrame, longest_lag: int = max(S.LAG_STEPS)) -> DataFrame:
    """Drop rows without a ``units_lag_<longest>``: the warm-up rows of each series."""
    return df.where(F.col(f"units_lag_{longest_lag}").isNotNull())


def forward_label(df: DataFrame, horizon: int = S.HORIZON_DAYS, label: str = S.LABEL_COL,
                  keys: tuple[str, ...] = S.KEYS, complete_col: str | None = "label_complete") -> DataFrame:
    """Sum of the non-NULL units of the next ``horizon`` rows of the series.

    Partial near the end of a series and NULL on its last row. When
    ``complete_col`` is given, it is true exactly when ``horizon`` rows follow.
    """
    frame = series_window(keys).rowsBetween(1, horizon)
    cols = [F.sum("units").over(frame).alias(label)]
    if complete_col:
        cols.append((F.count(F.lit(1)).over(frame) == F.lit(horizon)).alias(complete_col))
    return df.select("*", *cols)


def complete_forward_label(df: DataFrame, horizon: int = S.HORIZON_DAYS, label: str = S.LABEL_COL,
                           keys: tuple[str, ...] = S.KEYS) -> DataFrame:
    """The forward label where ``horizon`` rows follow, else NULL."""
    frame = series_window(keys).rowsBetween(1, horizon)
    full = F.count(F.lit(1)).over(frame) == F.lit(horizon)
    return df.select("*", F.when(full, F.sum("units").over(frame)).alias(label))


def placeholder_label(df: DataFrame, horizon: int = S.HORIZON_DAYS, label: str = S.LABEL_COL,
                      keys: tuple[str, ...] = S.KEYS) -> DataFrame:
    """The placeholder label: next-row units summed over the last ``horizon`` rows.

    Each row first takes the units of the row after it; the label is the sum
    of that value over the current and the ``horizon - 1`` previous rows, so
    it covers rows t - horizon + 2 .. t + 1. It is NULL unless all
    ``horizon`` rows of the frame exist and carry a next value, which makes
    it NULL on a series' first ``horizon - 1`` rows and its last row. This
    label overlaps the lag and mean features; it is offered to compare with
    models trained on it, not as a forecasting target.
    """
    w = series_window(keys)
    with_next = df.select("*", F.lead("units").over(w).alias("_next_units"))
    frame = w.rowsBetween(-(horizon - 1), 0)
    full = F.count("_next_units").over(frame) == F.lit(horizon)
    return with_next.select(*df.columns, F.when(full, F.sum("_next_units").over(frame)).alias(label))


def series_row_counts(df: DataFrame, keys: tuple[str, ...] = S.KEYS, name: str = "n_rows") -> DataFrame:
    """Add the number of rows of each row's series (no ordering, one pass)."""
    return df.select("*", F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias(name))


def min_history_filter(df: DataFrame, min_history: int = S.MIN_HISTORY,
                       keys: tuple[str, ...] = S.KEYS) -> DataFrame:
    """Keep every row of the series that have at least ``min_history`` rows."""
    return series_row_counts(df, keys).where(F.col("n_rows") >= F.lit(min_history))


def future_dates(df: DataFrame, horizon: int = S.HORIZON_DAYS, keys: tuple[str, ...] = S.KEYS) -> DataFrame:
    """The ``horizon`` calendar days after each series' last ``ds``."""
    last = df.groupBy(*keys).agg(F.max("ds").alias("_last"))
    return last.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
        "_last",
    ).select(*keys, F.col("step").cast("int").alias("step"), F.date_add("_last", F.col("step")).alias("ds"))
