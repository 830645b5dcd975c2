"""Jobs that score stored forecast runs against actual daily demand.

Only the sale days that forecasts cover are rolled up: the forecast date
span is read first (one small aggregate over the forecast table) and pushed
into the till-line scan, so a two-month evaluation reads two months of
sales, not the whole history.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators import metrics as M
from tillcast.operators.rollup import daily_rollup, sale_day_between
from tillcast.session import output_path
from tillcast.sources.tables import forecast_rows, read_forecasts, read_pos_daily, sales_lines

MODELS = ("gbt_global", "seasonal_baseline")


def _daily_between(spark: SparkSession, data_dir: str, first: dt.date | None,
                   last: dt.date | None) -> DataFrame:
    pos = read_pos_daily(spark, data_dir)
    if first is None:
        pos = pos.where(F.lit(False))
    else:
        pos = sale_day_between(pos, first, last)
    return daily_rollup(sales_lines(pos))


def _pairs(spark: SparkSession, data_dir: str, first: dt.date | None = None,
           last: dt.date | None = None) -> DataFrame:
    fc = forecast_rows(read_forecasts(spark, data_dir))
    if first is not None:
        fc = fc.where(F.col("ds").between(F.lit(first), F.lit(last)))
    span = fc.agg(F.min("ds"), F.max("ds")).first()
    return M.forecast_pairs(fc, _daily_between(spark, data_dir, span[0], span[1]))


def _last_sale_day(spark: SparkSession, data_dir: str) -> dt.date | None:
    return read_pos_daily(spark, data_dir).agg(F.max(F.to_date("sale_date"))).first()[0]


def forecast_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts with a fixed schema; NaN forecasts and bounds as NULL."""
    return forecast_rows(read_forecasts(spark, data_dir))


def forecast_actuals_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable forecast paired with the actual daily units of its series and day."""
    return _pairs(spark, data_dir)


def _run_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return M.error_metrics(_pairs(spark, data_dir), ["run_id", "model"], names=(name,), count_name=None)


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per forecast run."""
    return _run_metric(spark, data_dir, "mae")


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error per forecast run."""
    return _run_metric(spark, data_dir, "rmse")


def metric_wmape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total absolute error over total absolute demand per forecast run."""
    return _run_metric(spark, data_dir, "wmape")


def metric_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total signed error over total absolute demand per run; positive = over-forecast."""
    return _run_metric(spark, data_dir, "bias")


def metric_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean relative error per run, demand floored at 1."""
    return _run_metric(spark, data_dir, "mape")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five metrics and the pair count per forecast run."""
    return M.error_metrics(_pairs(spark, data_dir), ["run_id", "model"])


def metrics_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five metrics per forecast run and series."""
    return M.error_metrics(_pairs(spark, data_dir), ["run_id", "model", *S.KEYS])


def quality_gate(spark: SparkSession, data_dir: str, threshold: float = S.WMAPE_THRESHOLD) -> DataFrame:
    """Pass/fail per forecast run: WMAPE at most ``threshold``; a NULL WMAPE fails."""
    return metric_wmape(spark, data_dir).select("run_id", "model", "wmape", M.gate_passed("wmape", threshold).alias("passed"))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: forecast days, days lacking a value, matched and unmatched days."""
    fc = forecast_rows(read_forecasts(spark, data_dir))
    span = fc.agg(F.min("ds"), F.max("ds")).first()
    return M.forecast_coverage(fc, _daily_between(spark, data_dir, span[0], span[1]))


def model_comparison(spark: SparkSession, data_dir: str, holdout_days: int = S.HOLDOUT_DAYS) -> DataFrame:
    """Metrics per model over the ``holdout_days`` days ending on the last sale day."""
    last = _last_sale_day(spark, data_dir)
    if last is None:
        pairs = _pairs(spark, data_dir).where(F.lit(False))
    else:
        pairs = _pairs(spark, data_dir, last - dt.timedelta(days=holdout_days - 1), last)
    return M.error_metrics(pairs, ["model"], count_name="holdout_rows")


def comparison_report(comparison: DataFrame, holdout_days: int = S.HOLDOUT_DAYS,
                      models: tuple[str, ...] = MODELS) -> DataFrame:
    """One JSON document: each model's metrics (``{}`` without pairs) and ``holdout_days``.

    The comparison has one row per model, so the aggregate that assembles
    the document sees at most a handful of rows.
    """
    metrics = F.to_json(
        F.struct(*[F.col(n) for n in M.METRIC_NAMES]), {"ignoreNullFields": "false"}
    )
    parts = [F.lit("{")]
    for i, model in enumerate(models):
        member = F.coalesce(F.max(F.when(F.col("model") == model, metrics)), F.lit("{}"))
        parts += [F.lit(("" if i == 0 else ", ") + json.dumps(model) + ": "), member]
    parts += [F.lit(f', "holdout_days": {int(holdout_days)}}}')]
    return comparison.agg(F.concat(*parts).alias("report"))


def eval_report(spark: SparkSession, data_dir: str, holdout_days: int = S.HOLDOUT_DAYS,
                dest: str | None = None) -> DataFrame:
    """Tree model versus baseline on the holdout window, written as one JSON file."""
    report = comparison_report(model_comparison(spark, data_dir, holdout_days), holdout_days)
    dest = dest or output_path(spark, "reports", "eval_report", data_dir)
    report.coalesce(1).write.mode("overwrite").text(dest)
    return spark.read.text(dest).select(F.col("value").alias("report"))


def baseline_label_window(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS,
                          model: str = "seasonal_baseline") -> DataFrame:
    """Baseline daily forecasts summed over the same following rows as the 7-row label."""
    fc = M.usable_forecasts(
        forecast_rows(read_forecasts(spark, data_dir)).where(F.col("model") == model)
    )
    last = fc.agg(F.max("ds")).first()[0]
    pos = read_pos_daily(spark, data_dir)
    if last is not None:
        # Rows after the last forecast day cannot be part of a complete block.
        pos = pos.where(F.col("sale_date") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
    daily = daily_rollup(sales_lines(pos)).select(*S.KEYS, "ds", "units")
    return M.label_window_sums(daily, fc.select("run_id", *S.KEYS, "ds", "yhat"), horizon)


#: Values that an error sketch keeps a level; ranks are then off by about 0.3 %.
SKETCH_SIZE = 1000


def forecast_bounds(spark: SparkSession, data_dir: str, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Bounds for every stored forecast from the model's own errors on earlier days, on forecasts of similar size.

    Size classes double: below 2 units, 2 to 4, 4 to 8 and so on. A day's errors become one quantile sketch for each
    model and class, and a forecast's past is the merger of all earlier days' sketches, so that neither forecasts nor
    errors are sorted or gathered. ``n_past`` counts the errors; without any, the bounds are NULL.
    """
    forecasts = M.usable_forecasts(forecast_rows(read_forecasts(spark, data_dir)))
    # Binary digits of the whole units tell the class exactly, unlike a logarithm.
    size_class = F.length(F.bin(F.greatest(F.floor(F.least(F.abs("yhat"), F.lit(1e18))), F.lit(1))))
    errors = _pairs(spark, data_dir).select("model", size_class.alias("size_class"), "ds", (F.col("y") - F.col("yhat")).alias("error"))
    forecasts = forecasts.withColumn("size_class", size_class)
    group = ["model", "size_class"]
    by_day = errors.groupBy(*group, "ds").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("error", F.lit(SKETCH_SIZE)).alias("errors"))
    # One row for each model, class and forecast day: bounded by the calendar.
    earlier = Window.partitionBy(*group).orderBy(F.unix_date("ds")).rangeBetween(Window.unboundedPreceding, -1)
    past = forecasts.select(*group, "ds").distinct().join(by_day, [*group, "ds"], "left").select(
        *group, "ds", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_past"), F.kll_merge_agg_double("errors").over(earlier).alias("errors")
    )

    def error(rank: float) -> Column:
        return F.when(F.col("n_past") > 0, F.kll_sketch_get_quantile_double("errors", F.lit(rank)))

    past = past.select(*group, "ds", "n_past", error(low).alias("low"), error(high).alias("high"))
    return forecasts.join(past, [*group, "ds"]).select(
        "run_id", "model", *S.KEYS, "ds", "yhat", "n_past", (F.col("yhat") + F.col("low")).alias("lower"), (F.col("yhat") + F.col("high")).alias("upper")
    )
