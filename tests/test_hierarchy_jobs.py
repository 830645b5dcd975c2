"""Demand by region and category, related series, gaps, request skew and forecast runs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators.metrics import error_metrics
from tillcast.plans import hierarchy_jobs, model_jobs, profile_jobs, sales_jobs

DAY = dt.datetime(2025, 1, 1)


def _tables(spark, folder, sales, stores=(), products=()):
    """Made-up tables: sales are (store, SKU, days after DAY, units)."""
    lines = [(k, s, p, DAY + dt.timedelta(days=d), u, 1.0, 0, DAY) for k, (s, p, d, u) in enumerate(sales)]
    for name, rows, schema in (("pos_daily", lines, S.POS_DAILY), ("stores", stores, S.STORES), ("products", products, S.PRODUCTS)):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")


def test_demand_at_every_level(spark, scratch_dir):
    _tables(
        spark, scratch_dir, [("S1", "K1", 0, 2.0), ("S1", "K1", 0, 1.0), ("S2", "K1", 0, 4.0), ("S3", "K2", 0, None)],
        [(1, "S1", "north"), (2, "S1", "south"), (3, "S2", "south"), (4, "S3", "south"), (5, "S3", None)], [(1, "K1", "tea")],
    )
    rows = {tuple(r)[:3]: (r.units, r.n_series) for r in hierarchy_jobs.hierarchy_rollup(spark, scratch_dir).collect()}
    assert rows == {
        ("total", None, None): (7.0, 3), ("region", "south", None): (7.0, 2), ("region", "unknown", None): (None, 1),
        ("category", None, "tea"): (7.0, 2), ("category", None, "unknown"): (None, 1),
        ("region_category", "south", "tea"): (7.0, 2), ("region_category", "unknown", "unknown"): (None, 1),
    }


def test_levels_add_up(spark, sf0001):
    rows = hierarchy_jobs.hierarchy_rollup(spark, sf0001).groupBy("level").agg(F.sum("units"), F.sum("n_series")).collect()
    total = sales_jobs.daily_totals(spark, sf0001).agg(F.sum("units")).first()[0]
    assert len(rows) == 4 and len({r[2] for r in rows}) == 1
    assert all(r[1] == pytest.approx(total) for r in rows)


def test_last_week_of_related_series(spark, scratch_dir):
    """K1 sells daily; K2, of the same category, sold within the week before day 40 and long before."""
    sales = [("S1", "K1", d, 1.0) for d in range(41)] + [("S1", "K2", 33, 10.0), ("S1", "K2", 32, 100.0), ("S2", "K1", 39, 5.0), ("S2", "K1", 40, 50.0)]
    _tables(spark, scratch_dir, sales, [(1, "S1", "north"), (2, "S2", "north")], [(1, "K1", "tea"), (2, "K2", "tea")])
    rows = {r.ds: r for r in hierarchy_jobs.cross_series_features(spark, scratch_dir).collect()}
    assert len(rows) == 13
    last = rows[(DAY + dt.timedelta(days=40)).date()]
    assert (last.store_category_units_7, last.region_sku_units_7) == (17.0, 12.0)


def test_unknown_groups_have_no_related_sales(spark, scratch_dir):
    _tables(spark, scratch_dir, [("S1", "K1", d, 1.0) for d in range(30)])
    rows = hierarchy_jobs.cross_series_features(spark, scratch_dir).collect()
    assert len(rows) == 2 and all(r[3:] == (None, None) for r in rows)


def test_gaps_lie_between_selling_days(spark, scratch_dir):
    units = {0: 14.0, 1: 14.0, 3: 0.0, 4: -28.0, 5: 7.0, 6: None, 7: 7.0, 9: 0.0}
    _tables(spark, scratch_dir, [("S1", "K1", d, u) for d, u in units.items()])
    gaps = [tuple(r)[2:] for r in profile_jobs.demand_gaps(spark, scratch_dir).orderBy("gap_start").collect()]
    assert gaps == [(dt.date(2025, 1, 3), dt.date(2025, 1, 5), 3, 3.0), (dt.date(2025, 1, 7), dt.date(2025, 1, 7), 1, 0.25)]


def test_request_features_against_training_rows(spark, scratch_dir):
    _tables(spark, scratch_dir, [("S1", "K1", d, 2.0) for d in range(90)])
    bodies = [
        '{"store_id": "S1", "sku_id": "K1", "features": {"dow": 0, "units_lag_1": 4}}',
        '{"rows": [{"features": {"units_lag_1": 2}}, {"features": {"Units_Lag_1": 9}}]}', "{",
    ]
    log = [(k, DAY, "/predict_batch" if "rows" in b else "/predict", b) for k, b in enumerate(bodies)]
    spark.createDataFrame(log, S.SCORE_REQUESTS).write.parquet(f"{scratch_dir}/score_requests.parquet")
    rows = {r.feature: r for r in profile_jobs.feature_skew(spark, scratch_dir).collect()}
    assert set(rows) == set(S.MODEL_INPUTS)
    lag, dow = rows["units_lag_1"], rows["dow"]
    assert tuple(lag)[1:] == (3, 1, 2.0, 2.0, 0.0, None)
    assert (dow.n_absent, dow.served_mean) == (2, 0.0) and dow["shift"] == pytest.approx(-dow.train_mean / dow.train_sd)


def test_month_ends():
    assert model_jobs.month_ends_before(dt.date(2024, 3, 31), 2) == [dt.date(2024, 2, 29), dt.date(2024, 1, 31)]


def test_replayed_months_compare_with_the_naive_forecast(spark, sf001):
    rows = model_jobs.rolling_backtest(spark, sf001, months=1).persist()
    assert rows.count() > 0 and {r[0] for r in rows.select("as_of").distinct().collect()} == {dt.date(2025, 11, 30)}
    wmape = [error_metrics(rows, yhat=c, names=("wmape",)).first().wmape for c in ("yhat", "naive")]
    assert wmape[0] <= 1.25 * wmape[1]
