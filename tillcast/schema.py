"""Declared schemas, column names and default parameters shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Series key of the daily panel.
KEYS: tuple[str, ...] = ("store_id", "sku_id")
DATE_COL = "ds"

# Lag steps, in rows, of the feature table.
LAG_STEPS: tuple[int, ...] = (1, 7, 14, 28)

# Trailing-mean windows in rows (named units_ma_7 and units_ma_28).
MA_WINDOWS: tuple[int, ...] = (7, 28)
# The SQL form of the feature build averages one row fewer under the same names.
MA_WINDOWS_SQL: tuple[int, ...] = (6, 27)

# Model inputs, in the order the model reads them.
MODEL_INPUTS: tuple[str, ...] = (
    "units_lag_1",
    "units_lag_7",
    "units_lag_14",
    "units_lag_28",
    "units_ma_7",
    "units_ma_28",
    "avg_price",
    "promo_touches",
    "dow",
    "week_of_year",
    "month_of_year",
    "is_weekend",
)

# Columns of the feature table, in table order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "store_id",
    "sku_id",
    "ds",
    "units",
    "avg_price",
    "promo_touches",
    "units_lag_1",
    "units_lag_7",
    "units_lag_14",
    "units_lag_28",
    "units_ma_7",
    "units_ma_28",
    "dow",
    "week_of_year",
    "month_of_year",
    "is_weekend",
)

LABEL_COL = "y_units_h7"
HORIZON_DAYS = 7
HOLDOUT_DAYS = 28
LOOKBACK_DAYS = 730
EDA_LOOKBACK_DAYS = 180
MIN_HISTORY = 180
WMAPE_THRESHOLD = 0.35
MAPE_EPS = 1.0

POS_DAILY = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("units_sold", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("promo_flag", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
# A forecast file written by a model without intervals may lack these.
FORECAST_OPTIONAL = ("yhat_lower", "yhat_upper")

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("artifact_uri", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("wmape", T.DoubleType()),
        T.StructField("is_default", T.BooleanType()),
    ]
)

RUN_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("horizon_days", T.IntegerType()),
        T.StructField("holdout_days", T.IntegerType()),
        T.StructField("wmape_threshold", T.DoubleType()),
        T.StructField("params", T.StringType()),
    ]
)

# Normalised sales lines: one row per till line with its sale day.
STORES = T.StructType(
    [
        T.StructField("store_key", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("units_sold", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("promo_flag", T.IntegerType()),
    ]
)

# Daily panel produced by the rollup.
DAILY = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("units", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("promo_touches", T.LongType()),
    ]
)
