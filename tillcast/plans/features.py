"""The daily feature table: rollup, lags, trailing means, calendar fields.

Plan shape: Parquet scan with the lookback pushed down -> partial aggregate
-> shuffle on (store, SKU, day) -> final aggregate -> shuffle on (store, SKU)
-> one sort per series -> all windows -> filter. The second shuffle moves
daily rows, which are far fewer than till lines.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillcast import schema as S
from tillcast.functions.calendar import calendar_columns
from tillcast.operators.rollup import daily_rollup, lookback_filter
from tillcast.operators.series import lag_columns, trailing_mean_columns, warmup_filter
from tillcast.sources.tables import sales_lines


def add_features(daily: DataFrame, ma_windows: tuple[int, ...] = S.MA_WINDOWS, week: str = "iso",
                 keys: tuple[str, ...] = S.KEYS) -> DataFrame:
    """Lags, trailing means and calendar fields of a daily panel, in table order.

    ``daily`` has one row per series and day with ``units``, ``avg_price`` and
    ``promo_touches``. No rows are dropped here.
    """
    return daily.select(
        *keys,
        "ds",
        "units",
        "avg_price",
        "promo_touches",
        *lag_columns("units", S.LAG_STEPS, keys),
        *trailing_mean_columns("units", ma_windows, S.MA_WINDOWS, keys),
        *calendar_columns("ds", week),
    )


def features_from_daily(daily: DataFrame, ma_windows: tuple[int, ...] = S.MA_WINDOWS,
                        week: str = "iso") -> DataFrame:
    """Feature rows of a daily panel, warm-up rows removed."""
    return warmup_filter(add_features(daily, ma_windows, week))


def build_feature_table(pos: DataFrame, as_of: dt.date | str, lookback_days: int = S.LOOKBACK_DAYS,
                        ma_windows: tuple[int, ...] = S.MA_WINDOWS, week: str = "iso") -> DataFrame:
    """Raw till lines -> the 16-column feature table over the lookback window."""
    daily = daily_rollup(sales_lines(lookback_filter(pos, as_of, lookback_days)))
    return features_from_daily(daily, ma_windows, week)


def feature_sql_text() -> str:
    """The feature query in Spark SQL, with the source bound as ``IDENTIFIER(:source)``."""
    return resources.files("tillcast.sql").joinpath("feature_table.sql").read_text()


def run_feature_sql(spark: SparkSession, source: str, as_of: dt.date | str,
                    lookback_days: int = S.LOOKBACK_DAYS) -> DataFrame:
    """Run the feature SQL over table or view ``source`` with bound parameters."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return spark.sql(
        feature_sql_text(),
        args={"source": source, "as_of": as_of, "lookback_days": lookback_days},
    )
