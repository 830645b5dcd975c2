"""Jobs over the till lines: scans, rollups, features, labels and splits.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``, plus keyword parameters with the library's
defaults. Jobs that must persist their result write it under the session's
workspace (see ``tillcast.session``) and return the table read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.functions.calendar import calendar_columns, holiday_calendar, sunday_week
from tillcast.operators import rollup, series
from tillcast.operators.known_then import features_known_then
from tillcast.operators.split import (
    drop_unlabelled as drop_unlabelled_rows,
    split_column,
    validation_report,
)
from tillcast.plans.features import build_feature_table, run_feature_sql
from tillcast.plans.training import build_training_frame
from tillcast.session import output_path, workspace
from tillcast.sources.sinks import count_frame, write_parquet, write_table
from tillcast.sources.tables import read_pos_daily, sales_lines

log = logging.getLogger("tillcast")

# The as-of date of the sales history: its last sale day.
AS_OF = "2025-12-31"


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.daily_rollup(sales_lines(read_pos_daily(spark, data_dir)))


def _features(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
              lookback_days: int = S.LOOKBACK_DAYS) -> DataFrame:
    return build_feature_table(read_pos_daily(spark, data_dir), as_of, lookback_days)


# ---------------------------------------------------------------- scans


def sales_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every till line as (store, SKU, sale day, units, price, promo), schema-checked."""
    return sales_lines(read_pos_daily(spark, data_dir))


def lookback_filter(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                    days: int = S.LOOKBACK_DAYS) -> DataFrame:
    """Raw lines of the ``days + 1`` sale days ending at ``as_of``, unchanged."""
    return rollup.lookback_filter(read_pos_daily(spark, data_dir), as_of, days)


# ---------------------------------------------------------------- rollups


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store, SKU and sale day over all lines."""
    return _daily(spark, data_dir)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per sale day over all stores and SKUs."""
    return rollup.daily_totals(sales_lines(read_pos_daily(spark, data_dir)))


def eda_daily_totals(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                     days: int = S.EDA_LOOKBACK_DAYS) -> DataFrame:
    """Exploration view: last 180 days rolled up, then units and active series per day."""
    pos = rollup.lookback_filter(read_pos_daily(spark, data_dir), as_of, days)
    return rollup.daily_activity(rollup.daily_rollup(sales_lines(pos)))


def series_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rollup in (store_id, sku_id, ds) order, binary string order."""
    return _daily(spark, data_dir).orderBy(*S.KEYS, "ds")


# ---------------------------------------------------------------- windows


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units 1, 7, 14 and 28 rows back in each series of the daily rollup."""
    return series.add_lags(_daily(spark, data_dir).select(*S.KEYS, "ds", "units"))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 28-row means of units, current row excluded."""
    return series.add_trailing_means(_daily(spark, data_dir).select(*S.KEYS, "ds", "units"))


def rolling_mean_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means as the SQL file writes them: 6 and 27 rows, under the 7 and 28 names."""
    return series.add_trailing_means(
        _daily(spark, data_dir).select(*S.KEYS, "ds", "units"), S.MA_WINDOWS_SQL, S.MA_WINDOWS
    )


def warmup_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows that have a 28-row lag."""
    lagged = series.add_lags(_daily(spark, data_dir).select(*S.KEYS, "ds", "units"), (28,))
    return series.warmup_filter(lagged)


def forward_label(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS) -> DataFrame:
    """Units of the next ``horizon`` rows, with a flag for complete windows."""
    return series.forward_label(_daily(spark, data_dir).select(*S.KEYS, "ds", "units"), horizon).drop("units")


def placeholder_label(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS) -> DataFrame:
    """The one-row-ahead placeholder label over the daily rollup."""
    return series.placeholder_label(_daily(spark, data_dir).select(*S.KEYS, "ds", "units"), horizon).drop("units")


# ---------------------------------------------------------------- calendar


def _sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_lines(read_pos_daily(spark, data_dir)).select("ds").distinct()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week, ISO week, month and weekend flag of every sale day."""
    return _sale_days(spark, data_dir).select("ds", *calendar_columns("ds", "iso"))


def week_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday-start week number of every sale day."""
    return _sale_days(spark, data_dir).select("ds", sunday_week("ds").alias("week_sunday"))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """US federal holidays from the first sale year to the year after the last."""
    first, last = (
        read_pos_daily(spark, data_dir)
        .agg(F.min(F.year("sale_date")), F.max(F.year("sale_date")))
        .first()
    )
    if first is None:
        return holiday_calendar(spark, 1, 0)
    return holiday_calendar(spark, int(first), int(last) + 1)


# ---------------------------------------------------------------- feature table


def feature_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  lookback_days: int = S.LOOKBACK_DAYS, dest: str | None = None) -> DataFrame:
    """Flagship: till lines -> daily feature table, written as Parquet and read back.

    Replaces ``dest`` (default: ``tables/feature_table-<input tag>`` in the workspace) and
    logs the written row count.
    """
    dest = dest or output_path(spark, "tables", "feature_table", data_dir)
    write_parquet(_features(spark, data_dir, as_of, lookback_days), dest, label="feature_table")
    return spark.read.parquet(dest)


def feature_table_sql(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                      lookback_days: int = S.LOOKBACK_DAYS) -> DataFrame:
    """The feature build as Spark SQL text, with the source bound as an identifier."""
    view = f"pos_daily_{uuid.uuid4().hex[:8]}"
    read_pos_daily(spark, data_dir).createOrReplaceTempView(view)
    return run_feature_sql(spark, view, as_of, lookback_days)


def sql_materialize(spark: SparkSession, data_dir: str, dest_table: str | None = None,
                    as_of: str = AS_OF, lookback_days: int = S.LOOKBACK_DAYS, runs: int = 2) -> DataFrame:
    """Run the feature SQL and replace ``dest_table`` with the result, ``runs`` times.

    Returns the destination as read back: one copy of the result however
    often the job ran, since every run replaces the whole table. Without a
    name, the table gets one of its own.
    """
    dest_table = dest_table or f"feature_table_{uuid.uuid4().hex[:12]}"
    location = workspace(spark, "catalog", dest_table)
    for _ in range(runs):
        result = feature_table_sql(spark, data_dir, as_of, lookback_days)
        write_table(result, dest_table, location)
    spark.catalog.refreshTable(dest_table)
    return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": dest_table})


def parquet_export(spark: SparkSession, data_dir: str, dest: str | None = None,
                   as_of: str = AS_OF, lookback_days: int = S.LOOKBACK_DAYS) -> DataFrame:
    """Export the feature table to a Parquet folder (overwrite) and report rows written."""
    dest = dest or output_path(spark, "exports", "feature_table", data_dir)
    rows = write_parquet(_features(spark, data_dir, as_of, lookback_days), dest, label="feature_export")
    return count_frame(spark, rows_written=rows)


def feature_projection(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Keys plus the 12 model inputs in model order."""
    return _features(spark, data_dir, as_of).select(*S.KEYS, "ds", *S.MODEL_INPUTS)


# ---------------------------------------------------------------- labels and splits


def label_table(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS,
                dest: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Forward label of every feature row (partial at the end), written as a table."""
    labels = series.forward_label(_features(spark, data_dir, as_of), horizon, complete_col=None)
    dest = dest or output_path(spark, "tables", "label_table", data_dir)
    write_parquet(labels.select(*S.KEYS, "ds", S.LABEL_COL), dest, label="label_table")
    return spark.read.parquet(dest)


def drop_unlabelled(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS, as_of: str = AS_OF) -> DataFrame:
    """Label-table rows whose label is neither NULL nor NaN."""
    labels = series.forward_label(_features(spark, data_dir, as_of), horizon, complete_col=None)
    return drop_unlabelled_rows(labels.select(*S.KEYS, "ds", S.LABEL_COL))


def time_split(spark: SparkSession, data_dir: str, holdout_days: int = S.HOLDOUT_DAYS,
               gap_days: int = 0) -> DataFrame:
    """Daily rows labelled 'train' or 'holdout' at one table-wide cutoff."""
    pos = read_pos_daily(spark, data_dir)
    last = pos.agg(F.max(F.to_date("sale_date"))).first()[0]
    cutoff = None if last is None else last - dt.timedelta(days=holdout_days)
    daily = rollup.daily_rollup(sales_lines(pos)).select(*S.KEYS, "ds")
    return (
        daily.withColumn("split", split_column(cutoff, gap_days))
        .where(F.col("split").isNotNull())
        .withColumn("cutoff", F.lit(cutoff).cast("date"))
    )


def training_frame(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS,
                   holdout_days: int = S.HOLDOUT_DAYS, gap_days: int = 0,
                   dest: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Feature rows with complete forward labels, split into train and holdout tables."""
    tf = build_training_frame(_features(spark, data_dir, as_of), horizon, holdout_days, gap_days)
    dest = dest or output_path(spark, "tables", "training_frame", data_dir)
    tf.frame.withColumn("part", F.col("split")).write.mode("overwrite").partitionBy("part").parquet(dest)
    log.info("training frame written to %s, cutoff %s", dest, tf.cutoff)
    schema = f"{', '.join(f'`{c}` {t}' for c, t in tf.frame.dtypes)}, part string"
    return spark.read.schema(schema).parquet(dest).select(*tf.frame.columns)


def validate_frame(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Check the training frame; raise ``ValueError`` when it is not valid."""
    tf = build_training_frame(_features(spark, data_dir, as_of))
    report = validation_report(tf.frame)
    row = report.first()
    if not row["valid"]:
        raise ValueError(
            f"invalid training frame: missing columns {row['missing_columns']}, "
            f"{row['bad_targets']} bad targets"
        )
    return report


def panel_counts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Feature rows, distinct series, and train and holdout sizes, in one row."""
    # One pass counts rows and labelled rows per day and series-start; the cutoff then only picks days.
    rows = series.forward_label(_features(spark, data_dir, as_of).select(*S.KEYS, "ds", "units"), S.HORIZON_DAYS)
    labelled = F.col("label_complete") & F.col(S.LABEL_COL).isNotNull() & ~F.isnan(S.LABEL_COL)
    first = F.row_number().over(Window.partitionBy(*S.KEYS).orderBy("ds")) == 1
    days = rows.select("ds", labelled.alias("labelled"), first.alias("first")).groupBy("ds").agg(
        F.count("*").alias("rows"), F.count_if("first").alias("series"), F.count_if("labelled").alias("labelled")
    )
    last = F.max(F.when(F.col("labelled") > 0, F.col("ds"))).over(Window.partitionBy())
    train = F.col("ds") <= F.date_sub(last, S.HOLDOUT_DAYS)
    # One row per calendar day is left here.
    return days.withColumn("train", train).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("feature_rows"),
        F.coalesce(F.sum("series"), F.lit(0)).alias("series"),
        F.coalesce(F.sum(F.when(F.col("train"), F.col("labelled"))), F.lit(0)).alias("train_rows"),
        F.coalesce(F.sum(F.when(~F.col("train"), F.col("labelled"))), F.lit(0)).alias("holdout_rows"),
    )


def panel_counts_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ estimates of series and series-days."""
    pos = read_pos_daily(spark, data_dir)
    return pos.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("store_id", "sku_id"), rsd).cast("long").alias("series_approx"),
        F.approx_count_distinct(
            F.struct("store_id", "sku_id", F.to_date("sale_date")), rsd
        ).cast("long").alias("series_days_approx"),
    )


def min_history_filter(spark: SparkSession, data_dir: str, min_history: int = S.MIN_HISTORY, as_of: str = AS_OF) -> DataFrame:
    """Feature rows of the series with at least ``min_history`` rows."""
    kept = series.min_history_filter(_features(spark, data_dir, as_of).select(*S.KEYS, "ds", "units"), min_history)
    return kept.select(*S.KEYS, "ds", "units", F.col("n_rows").cast("long"))


def future_dates(spark: SparkSession, data_dir: str, horizon: int = S.HORIZON_DAYS, as_of: str = AS_OF) -> DataFrame:
    """The ``horizon`` days after each feature-table series' last date."""
    return series.future_dates(_features(spark, data_dir, as_of).select(*S.KEYS, "ds"), horizon)


def features_as_known(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = S.LOOKBACK_DAYS) -> DataFrame:
    """The feature table as a live forecast would have seen it: each row from the lines that arrived by the day after it.

    Training on these rows keeps lines that came late from telling a model what nobody knew yet.
    """
    return features_known_then(read_pos_daily(spark, data_dir), as_of, lookback_days)
