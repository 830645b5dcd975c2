"""Window features, labels, calendar fields and splits on hand-built series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.functions.calendar import calendar_columns, holiday_calendar, sunday_week
from tillcast.operators import series
from tillcast.operators.rollup import daily_rollup, lookback_filter
from tillcast.operators.split import assert_valid, drop_unlabelled, time_split, validation_report
from tillcast.plans.features import add_features, features_from_daily
from tillcast.plans.training import build_training_frame

START = dt.date(2021, 1, 1)


def forty_days(spark, start=START, store="S1", sku="K1", gaps=()):
    """One series of 40 days with units 1..40 (row numbers from 1)."""
    rows, day = [], start
    for i in range(1, 41):
        while day in gaps:
            day += dt.timedelta(days=1)
        rows.append((store, sku, day, float(i), 2.0, 0))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, S.DAILY)


def by_row(df, col):
    return [r[col] for r in df.orderBy("ds").collect()]


def test_lags_at_row_29(spark):
    out = series.add_lags(forty_days(spark))
    row = out.orderBy("ds").collect()[28]
    assert (row.units_lag_1, row.units_lag_7, row.units_lag_14, row.units_lag_28) == (28, 22, 15, 1)
    first = out.orderBy("ds").first()
    assert first.units_lag_1 is None


def test_trailing_means(spark):
    df = forty_days(spark)
    ma = series.add_trailing_means(df).orderBy("ds").collect()
    assert (ma[28].units_ma_7, ma[28].units_ma_28) == (25.0, 14.5)
    assert ma[0].units_ma_7 is None and ma[1].units_ma_7 == 1.0  # short frames allowed
    sql = series.add_trailing_means(df, S.MA_WINDOWS_SQL, S.MA_WINDOWS).orderBy("ds").collect()
    assert (sql[28].units_ma_7, sql[28].units_ma_28) == (25.5, 15.0)


def test_trailing_mean_skips_nulls(spark):
    rows = [("S", "K", START + dt.timedelta(days=i), None if i in (1, 2) else float(i), None, None)
            for i in range(5)]
    ma = series.add_trailing_means(spark.createDataFrame(rows, S.DAILY), (2,), (7,)).orderBy("ds").collect()
    assert ma[3].units_ma_7 is None  # both previous values are NULL
    assert ma[4].units_ma_7 == 3.0


def test_warmup_keeps_rows_29_to_40(spark):
    kept = series.warmup_filter(series.add_lags(forty_days(spark)))
    assert by_row(kept, "units") == [float(i) for i in range(29, 41)]


def test_forward_label(spark):
    out = series.forward_label(forty_days(spark)).orderBy("ds").collect()
    assert (out[28].y_units_h7, out[28].label_complete) == (231.0, True)
    assert (out[33].y_units_h7, out[33].label_complete) == (225.0, False)
    assert (out[38].y_units_h7, out[39].y_units_h7, out[39].label_complete) == (40.0, None, False)
    complete = series.complete_forward_label(forty_days(spark)).orderBy("ds").collect()
    assert [r.y_units_h7 for r in complete[33:]] == [None] * 7
    assert complete[32].y_units_h7 is not None


def test_placeholder_label(spark):
    out = series.placeholder_label(forty_days(spark)).orderBy("ds").collect()
    assert [out[i].y_units_h7 for i in (5, 6, 28, 39)] == [None, 35.0, 189.0, None]


def test_lags_count_rows_not_days(spark):
    gaps = {START + dt.timedelta(days=d) for d in (3, 4, 10)}
    out = series.add_lags(forty_days(spark, gaps=gaps)).orderBy("ds").collect()
    assert out[28].units_lag_28 == 1.0  # 28 rows back, although more than 28 days


@pytest.mark.parametrize(
    "day, dow, iso, sunday, weekend",
    [
        ("2021-01-01", 6, 53, 0, 0),
        ("2021-01-03", 1, 53, 1, 1),
        ("2022-01-01", 7, 52, 0, 1),
        ("2024-12-30", 2, 1, 52, 0),
    ],
)
def test_calendar_fields(spark, day, dow, iso, sunday, weekend):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "ds date")
    row = df.select(*calendar_columns("ds"), sunday_week("ds").alias("sunday")).first()
    assert (row.dow, row.week_of_year, row.sunday, row.is_weekend) == (dow, iso, sunday, weekend)
    sql_row = df.select(*calendar_columns("ds", "sunday")).first()
    assert sql_row.week_of_year == sunday


def test_holiday_calendar_2023_2026(spark):
    rows = holiday_calendar(spark, 2023, 2026).collect()
    assert len(rows) == 47
    observed = sorted(str(r.ds) for r in rows if r.holiday.endswith("_observed"))
    assert observed == ["2023-01-02", "2023-11-10", "2026-07-03"]
    days = {(r.holiday, str(r.ds)) for r in rows}
    assert ("thanksgiving", "2025-11-27") in days
    assert ("memorial_day", "2024-05-27") in days
    assert ("mlk_day", "2026-01-19") in days
    assert ("labor_day", "2023-09-04") in days


def test_rollup_lines_and_nulls(spark):
    lines = spark.createDataFrame(
        [
            ("S1", "K1", START, 2.0, 10.0, 1),
            ("S1", "K1", START, 3.0, None, 0),
            ("S1", "K1", START, 5.0, 20.0, None),
            ("S1", "K1 ", START, 1.0, 1.0, 0),  # a stray space makes another series
            ("S1", "K1", START + dt.timedelta(days=1), None, None, None),
        ],
        S.SALES,
    )
    out = {(r.sku_id, r.ds): r for r in daily_rollup(lines).collect()}
    day1 = out[("K1", START)]
    assert (day1.units, day1.avg_price, day1.promo_touches) == (10.0, 15.0, 1)
    day2 = out[("K1", START + dt.timedelta(days=1))]
    assert (day2.units, day2.avg_price, day2.promo_touches) == (None, None, None)
    assert ("K1 ", START) in out


def test_lookback_both_ends_and_time_of_day(spark):
    rows = [
        (1, "S", "K", dt.datetime(2023, 12, 31, 23, 59, 59), 1.0, 1.0, 0, dt.datetime(2024, 1, 1)),
        (2, "S", "K", dt.datetime(2024, 1, 1, 0, 0, 0), 1.0, 1.0, 0, dt.datetime(2024, 1, 1)),
        (3, "S", "K", dt.datetime(2025, 12, 31, 23, 59, 59), 1.0, 1.0, 0, dt.datetime(2026, 1, 1)),
        (4, "S", "K", dt.datetime(2026, 1, 1, 0, 0, 0), 1.0, 1.0, 0, dt.datetime(2026, 1, 1)),
    ]
    pos = spark.createDataFrame(rows, S.POS_DAILY)
    kept = sorted(r.txn_id for r in lookback_filter(pos, "2025-12-31", 730).collect())
    assert kept == [2, 3]


def test_lookback_reaches_parquet_scan(spark, sf0001):
    from tillcast.sources.tables import read_pos_daily

    from tests.test_plans import plan_of

    plan = plan_of(lookback_filter(read_pos_daily(spark, sf0001), "2025-12-31", 730))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date" in plan


def test_later_day_never_changes_earlier_rows(spark):
    base = forty_days(spark)
    changed = base.withColumn("units", F.when(F.col("ds") == START + dt.timedelta(days=35), 999.0)
                              .otherwise(F.col("units")))
    a = features_from_daily(base).where(F.col("ds") < START + dt.timedelta(days=35)).collect()
    b = features_from_daily(changed).where(F.col("ds") < START + dt.timedelta(days=35)).collect()
    assert sorted(a) == sorted(b)


def test_features_ignore_partitioning(spark):
    df = forty_days(spark).unionByName(forty_days(spark, sku="K2"))
    a = sorted(features_from_daily(df).collect())
    b = sorted(features_from_daily(df.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b


def test_min_history_boundary(spark):
    def series_of(n, sku):
        return [("S", sku, START + dt.timedelta(days=i), 1.0, 1.0, 0) for i in range(n)]

    df = spark.createDataFrame(series_of(179, "short") + series_of(180, "long"), S.DAILY)
    kept = series.min_history_filter(df, 180)
    assert {r.sku_id for r in kept.select("sku_id").distinct().collect()} == {"long"}
    assert kept.count() == 180


def test_future_dates_are_consecutive_after_gaps(spark):
    gaps = {START + dt.timedelta(days=d) for d in (38, 39)}
    out = series.future_dates(forty_days(spark, gaps=gaps), 7).orderBy("step").collect()
    last = START + dt.timedelta(days=41)
    assert [r.ds for r in out] == [last + dt.timedelta(days=k) for k in range(1, 8)]
    assert [r.step for r in out] == list(range(1, 8))


def test_time_split_with_gap(spark):
    df = forty_days(spark)
    cutoff = START + dt.timedelta(days=29)
    out = time_split(df, cutoff, gap_days=3).collect()
    train = [r.ds for r in out if r.split == "train"]
    hold = [r.ds for r in out if r.split == "holdout"]
    assert max(train) == cutoff - dt.timedelta(days=3)
    assert min(hold) == cutoff + dt.timedelta(days=1)
    assert len(out) == 40 - 3


def test_training_frame_disjoint_and_complete(spark):
    feats = features_from_daily(forty_days(spark).unionByName(forty_days(spark, sku="K2")))
    tf = build_training_frame(feats, holdout_days=3)
    train, hold = tf.train.collect(), tf.holdout.collect()
    assert max(r.ds for r in train) < min(r.ds for r in hold)
    assert len(train) + len(hold) == 2 * (12 - 7)  # rows 29..33 of each series have complete labels
    assert tf.cutoff == max(r.ds for r in hold) - dt.timedelta(days=3)


def test_drop_unlabelled_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (0.0,)], "y_units_h7 double")
    assert sorted(r.y_units_h7 for r in drop_unlabelled(df).collect()) == [0.0, 1.0]


def test_validation_cases(spark):
    cols = list(S.MODEL_INPUTS) + [S.LABEL_COL]
    rows = [tuple(float(i) for _ in cols) for i in range(32)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    assert assert_valid(frame)["valid"]
    with pytest.raises(ValueError, match="dow"):
        assert_valid(frame.drop("dow"))
    bad = frame.withColumn(S.LABEL_COL, F.when(F.col("units_lag_1") == 3.0, None).otherwise(F.col(S.LABEL_COL)))
    with pytest.raises(ValueError, match="1 rows"):
        assert_valid(bad)
    report = validation_report(frame.drop("dow").drop(S.LABEL_COL)).first()
    assert report.missing_columns == ["dow", S.LABEL_COL] and not report.valid
    nan_feature = frame.withColumn("dow", F.lit(float("nan")))
    assert validation_report(nan_feature).first().valid  # missing feature values are allowed


def test_add_features_column_order(spark):
    assert tuple(add_features(forty_days(spark)).columns) == S.FEATURE_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, folder):
    import os

    import duckdb

    from tests.conftest import data_root
    from tillcast.plans.sales_jobs import panel_counts_approx

    data_dir = os.path.join(data_root(), folder)
    row = panel_counts_approx(spark, data_dir).first()
    exact = duckdb.sql(
        f"SELECT COUNT(*), COUNT(DISTINCT (store_id, sku_id)), "
        f"COUNT(DISTINCT (store_id, sku_id, CAST(sale_date AS DATE))) "
        f"FROM read_parquet('{data_dir}/pos_daily.parquet')"
    ).fetchall()[0]
    assert row.rows == exact[0]
    assert abs(row.series_approx - exact[1]) <= 0.05 * exact[1]
    assert abs(row.series_days_approx - exact[2]) <= 0.05 * exact[2]


def test_approximate_counts_one_series(spark, scratch_dir):
    from tillcast.plans.sales_jobs import panel_counts_approx

    rows = [(i, "S1", "K1", dt.datetime(2024, 1, 1 + i % 5, 10), 1.0, 1.0, 0, dt.datetime(2024, 1, 6))
            for i in range(20)]
    spark.createDataFrame(rows, S.POS_DAILY).write.parquet(f"{scratch_dir}/pos_daily.parquet")
    row = panel_counts_approx(spark, scratch_dir).first()
    assert (row.rows, row.series_approx, row.series_days_approx) == (20, 1, 5)
