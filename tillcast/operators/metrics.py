"""Forecast-versus-actual pairs and error metrics, all in one aggregate pass.

With e = yhat - y: MAE = mean |e|, RMSE = sqrt(mean e^2), WMAPE = sum |e| /
sum |y|, bias = sum e / sum |y|, MAPE = mean |e| / max(|y|, eps). WMAPE and
bias are NULL when sum |y| is 0. Each metric is a partial aggregate, so the
shuffle carries one partial row per group and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators.series import series_window

METRIC_NAMES = ("mae", "rmse", "wmape", "mape", "bias")


def metric_columns(y: str = "y", yhat: str = "yhat", eps: float = S.MAPE_EPS) -> dict[str, Column]:
    """Aggregate expressions of the five error metrics, by name."""
    e = F.col(yhat) - F.col(y)
    abs_y = F.abs(F.col(y))
    return {
        "mae": F.avg(F.abs(e)),
        "rmse": F.sqrt(F.avg(e * e)),
        "wmape": F.try_divide(F.sum(F.abs(e)), F.sum(abs_y)),
        "mape": F.avg(F.abs(e) / F.greatest(abs_y, F.lit(float(eps)))),
        "bias": F.try_divide(F.sum(e), F.sum(abs_y)),
    }


def gate_passed(wmape: str, threshold: float) -> Column:
    """Whether a WMAPE is at most ``threshold``; a NULL one fails."""
    return F.coalesce(F.col(wmape) <= F.lit(threshold), F.lit(False))


def error_metrics(pairs: DataFrame, group_cols: list[str] | tuple[str, ...] = (), y: str = "y",
                  yhat: str = "yhat", eps: float = S.MAPE_EPS, names: tuple[str, ...] = METRIC_NAMES,
                  count_name: str | None = "n_pairs") -> DataFrame:
    """Error metrics of ``yhat`` against ``y`` per group (or overall when no groups).

    Rows where either value is NULL are left out, so every metric of a group
    is computed over the same rows.
    """
    both = pairs.where(F.col(y).isNotNull() & F.col(yhat).isNotNull())
    cols = metric_columns(y, yhat, eps)
    aggs = [cols[n].alias(n) for n in names]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    grouped = both.groupBy(*group_cols) if group_cols else both.groupBy()
    return grouped.agg(*aggs)


def usable_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows with a value (not NULL, not NaN), one per run, series and day.

    Rows equal on (run_id, store_id, sku_id, ds) are copies, so a plain
    ``distinct`` over the kept columns is exact; it compiles to a partial
    hash aggregate (map-side de-duplication), unlike ``dropDuplicates``,
    whose first-value buffers for string columns need a sort-based aggregate.
    """
    valid = forecasts.where(F.col("yhat").isNotNull() & ~F.isnan("yhat"))
    return valid.select("run_id", "model", *S.KEYS, "ds", "yhat").distinct()


def forecast_pairs(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Inner equi-join of usable forecasts with actual daily units (``y``)."""
    actual = daily.select(*S.KEYS, "ds", F.col("units").alias("y")).where(F.col("y").isNotNull())
    fc = usable_forecasts(forecasts)
    return fc.join(actual, [*S.KEYS, "ds"], "inner").select(
        "run_id", "model", *S.KEYS, "ds", "y", "yhat"
    )


def forecast_coverage(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Per run: distinct forecast days, days without a value, matched and unmatched."""
    fc = forecasts.select(
        "run_id", "model", *S.KEYS, "ds", F.nanvl("yhat", F.lit(None).cast("double")).alias("yhat")
    ).distinct()
    actual = daily.where(F.col("units").isNotNull()).select(*S.KEYS, "ds", F.lit(True).alias("_sold"))
    missing = F.col("yhat").isNull() | F.isnan("yhat")
    counted = fc.join(actual, [*S.KEYS, "ds"], "left").groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_forecast"),
        F.count_if(missing).alias("n_missing_yhat"),
        F.count_if(~missing & F.col("_sold").isNotNull()).alias("n_matched"),
    )
    return counted.select(
        "run_id",
        "model",
        "n_forecast",
        "n_missing_yhat",
        "n_matched",
        (F.col("n_forecast") - F.col("n_missing_yhat") - F.col("n_matched")).alias("n_unmatched"),
    )


def label_window_sums(daily: DataFrame, forecasts: DataFrame, horizon: int = S.HORIZON_DAYS,
                      run_col: str = "run_id", keys: tuple[str, ...] = S.KEYS,
                      require_units: bool = True) -> DataFrame:
    """Sum actual units and forecasts over the ``horizon`` rows after each daily row.

    ``daily`` holds (keys, ds, units) rows of each series; ``forecasts`` holds
    (run, keys, ds, yhat) with at most one row per run, series and day. A
    result row (run, keys, ds) appears when the ``horizon`` rows following
    ``ds`` in the series all have a forecast in the run (and, when
    ``require_units``, non-NULL units). The row at ``ds`` needs no forecast.

    The daily rows are numbered once per series; only rows that have a
    forecast enter the per-run window, which checks that a block of
    ``horizon`` forecast rows has consecutive row numbers.
    """
    w = series_window(keys)
    indexed = daily.select(
        *keys,
        "ds",
        "units",
        F.row_number().over(w).alias("_i"),
        F.lag("ds").over(w).alias("_prev_ds"),
    )
    joined = indexed.join(forecasts.select(run_col, *keys, "ds", "yhat"), [*keys, "ds"], "inner")
    block = Window.partitionBy(run_col, *keys).orderBy("_i").rowsBetween(0, horizon - 1)
    sums = joined.select(
        run_col,
        *keys,
        "_i",
        "_prev_ds",
        F.count(F.lit(1)).over(block).alias("_n"),
        F.max("_i").over(block).alias("_last"),
        F.count("units").over(block).alias("_n_units"),
        F.sum("units").over(block).alias(S.LABEL_COL),
        F.sum("yhat").over(block).alias("yhat_h7"),
    )
    ok = (
        (F.col("_n") == horizon)
        & (F.col("_last") - F.col("_i") == horizon - 1)
        & F.col("_prev_ds").isNotNull()
    )
    if require_units:
        ok = ok & (F.col("_n_units") == horizon)
    return sums.where(ok).select(
        run_col, *keys, F.col("_prev_ds").alias("ds"), S.LABEL_COL, "yhat_h7"
    )
