"""Jobs that show what the sales, forecasts and requests are worth: repeats, gaps, profiles, drift and skew."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators.requests import decode_requests, request_features
from tillcast.operators.rollup import daily_rollup
from tillcast.plans.features import build_feature_table
from tillcast.plans.forecast_jobs import forecast_actuals_join
from tillcast.plans.sales_jobs import AS_OF
from tillcast.plans.training import build_training_frame
from tillcast.sources.tables import read_forecasts, read_pos_daily, read_score_requests, sales_lines


#: Arrivals that a task sorts or groups at once, about: its memory doesn't grow with the table.
ARRIVALS_A_TASK = 1_000_000


def sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and day, the till lines at their first arrival beside all arrivals.

    A line is a ``txn_id``. The difference shows how much repeated deliveries inflate demand.
    """
    arrivals = read_pos_daily(spark, data_dir).select(
        "txn_id", "ingested_at", *S.KEYS, F.to_date("sale_date").alias("ds"), F.col("units_sold").alias("units")
    )
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(arrivals.count() / ARRIVALS_A_TASK))
    fields = [*S.KEYS, "ds", "units"]
    first = arrivals.repartition(tasks, "txn_id").groupBy("txn_id").agg(F.min(F.struct("ingested_at", *fields)).alias("line")).select(*(f"line.{c}" for c in fields))
    both = arrivals.select(*fields, F.lit(False).alias("first")).unionByName(first.withColumn("first", F.lit(True)))
    return both.repartition(tasks, *S.KEYS, "ds").groupBy(*S.KEYS, "ds").agg(
        F.count_if("first").alias("lines"), F.sum(F.when(F.col("first"), F.col("units"))).alias("units"),
        F.count_if(~F.col("first")).alias("arrivals"), F.sum(F.when(~F.col("first"), F.col("units"))).alias("units_all"),
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: its span, rows, gaps, zero-demand share and number of feature rows.

    Helps to choose the history that a baseline needs, and to find series that start late or stop early.
    """
    pos = read_pos_daily(spark, data_dir)
    first, last = pos.agg(F.min(F.to_date("sale_date")), F.max(F.to_date("sale_date"))).first()
    before = F.lag("ds").over(Window.partitionBy(*S.KEYS).orderBy("ds"))
    daily = daily_rollup(sales_lines(pos)).select(*S.KEYS, "ds", "units", F.coalesce(F.date_diff("ds", before) - 1, F.lit(0)).alias("gap"))
    profile = daily.groupBy(*S.KEYS).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count("*").alias("n_rows"), F.sum("gap").alias("missing_days"),
        F.max("gap").cast("long").alias("longest_gap"), F.try_divide(F.count_if(F.abs("units") <= 1e-9), F.count("units")).alias("zero_share"),
    )
    features = build_feature_table(pos, last or "1970-01-01").groupBy(*S.KEYS).agg(F.count("*").alias("feature_rows"))
    return profile.join(features, list(S.KEYS), "left").select(
        *S.KEYS, "first_ds", "last_ds", "n_rows", "missing_days", "longest_gap",
        F.date_diff("first_ds", F.lit(first).cast("date")).cast("long").alias("starts_late"),
        F.date_diff(F.lit(last).cast("date"), "last_ds").cast("long").alias("stops_early"),
        "zero_share", F.coalesce("feature_rows", F.lit(0)).alias("feature_rows"),
    )


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, how the error changed since the model's last earlier run that forecast it."""
    started = read_forecasts(spark, data_dir).groupBy("run_id", "model").agg(F.min("created_at").alias("started"))
    errors = forecast_actuals_join(spark, data_dir).groupBy("run_id", "model", *S.KEYS).agg(
        F.try_divide(F.sum(F.abs(F.col("yhat") - F.col("y"))), F.sum(F.abs("y"))).alias("wmape")
    )
    runs = Window.partitionBy("model", *S.KEYS).orderBy("started", "run_id")
    change = F.col("wmape") - F.col("prev_wmape")
    return (
        errors.join(started, ["run_id", "model"])
        .withColumns({"prev_run_id": F.lag("run_id").over(runs), "prev_wmape": F.lag("wmape").over(runs)})
        .where("prev_run_id is not null")
        .withColumn("change", F.when(F.abs(change) <= 1e-9, 0.0).otherwise(change))
        .select("run_id", "prev_run_id", "model", *S.KEYS, "wmape", "prev_wmape", "change", F.coalesce(F.col("change") > 0, F.lit(False)).alias("worse"))
    )


def demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of days between two selling days on which a series sold nothing: likely stock-outs.

    ``expected_units`` is what the series would have sold at its daily mean of the 28 calendar days before.
    """
    series = Window.partitionBy(*S.KEYS).orderBy(F.unix_date("ds"))
    daily = daily_rollup(sales_lines(read_pos_daily(spark, data_dir))).select(*S.KEYS, "ds", "units")
    selling = daily.withColumn("before", F.sum("units").over(series.rangeBetween(-27, 0))).where("units > 1e-9")
    days = F.date_diff("next", "ds") - 1
    return selling.withColumn("next", F.lead("ds").over(series)).where(days > 0).select(
        *S.KEYS, F.date_add("ds", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
        days.cast("long").alias("days"), (days * F.col("before") / 28).alias("expected_units"),
    )


def _per_input(row: DataFrame, values: Iterable[str]) -> DataFrame:
    """One row per model input, from a single row with a column for each value and input."""
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), *[F.col(f"{name}_{c}").alias(name) for name in values]) for c in S.MODEL_INPUTS
    ])))


def feature_skew(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per model input, its mean in the scoring requests against its mean and spread in the training rows.

    Shows the inputs that clients leave out or compute differently.
    """
    served = {
        "n_items": lambda c: F.count("*"),
        "n_absent": lambda c: F.count_if(~F.map_contains_key("features", c)),
        "served_mean": lambda c: F.avg(F.coalesce(F.try_element_at("features", F.lit(c)), F.lit(0.0))),
    }
    trained = {
        "train_mean": lambda c: F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))),
        "train_sd": lambda c: F.stddev_pop(F.coalesce(F.col(c).cast("double"), F.lit(0.0))),
    }
    items = request_features(decode_requests(read_score_requests(spark, data_dir)))
    train = build_training_frame(build_feature_table(read_pos_daily(spark, data_dir), as_of)).train
    sides = [
        _per_input(rows.agg(*[f(c).alias(f"{name}_{c}") for name, f in values.items() for c in S.MODEL_INPUTS]), values)
        for rows, values in ((items, served), (train, trained))
    ]
    return sides[0].join(sides[1], "feature").withColumn(
        "shift", F.try_divide(F.col("served_mean") - F.col("train_mean"), F.col("train_sd"))
    )
