"""Tree model and seasonal baseline: fit, score, save/load, curve, signal recovery."""

from __future__ import annotations

import datetime as dt
import functools
import math
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators.metrics import error_metrics
from tillcast.plans import model_jobs as MJ
from tillcast.plans.features import build_feature_table, features_from_daily
from tillcast.plans.training import build_training_frame
from tillcast.sources.synthetic import synthetic_demand
from tillcast.sources.tables import read_pos_daily


@pytest.fixture(scope="module")
def small_frame(spark):
    return build_training_frame(features_from_daily(synthetic_demand(spark, 2, 2, 220, seed=7).drop("t")))


@pytest.fixture(scope="module")
def source():
    return f"a small panel {uuid.uuid4()}"


def _daily(spark, values, sku="K", start=dt.date(2023, 1, 1)):
    rows = [("S", sku, start + dt.timedelta(days=i), None if v is None else float(v), 1.0, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, S.DAILY)


def _sales(spark, rows, folder):
    spark.createDataFrame(rows, S.POS_DAILY).write.parquet(f"{folder}/pos_daily.parquet")


def test_scoring_without_feature_rows_gives_none(spark, scratch_dir):
    day = dt.datetime(2025, 12, 1)
    for k, rows in enumerate(([], [(1, "S1", "K1", day, 1.0, 1.0, 0, day)])):
        _sales(spark, rows, f"{scratch_dir}/{k}")
        got = MJ.batch_score(spark, f"{scratch_dir}/{k}")
        assert got.columns == ["store_id", "sku_id", "ds", "yhat"] and got.isEmpty()


def test_trained_model_is_no_worse_than_the_naive_forecast(spark, scratch_dir):
    # Made-up sales whose weekly total follows promotions and the month, with noise.
    last, random = dt.datetime(2025, 12, 31), np.random.default_rng(8)
    rows = [
        (1000 * s + k, f"S{s}", "K1", day := last - dt.timedelta(days=k), float(random.poisson(20 + 5 * s + 10 * (day.weekday() > 4) + 6 * (day.month % 2))), 1.0, 0, day)
        for s in range(6) for k in range(600)
    ]
    _sales(spark, rows, scratch_dir)
    got = MJ.gbt_train(spark, scratch_dir, {"n_estimators": 40, "max_depth": 5})
    features = build_feature_table(read_pos_daily(spark, scratch_dir), "2025-12-31").select("store_id", "sku_id", "ds", "units_ma_7")
    wmape = [F.sum(F.abs(c - F.col(S.LABEL_COL))) / F.sum(S.LABEL_COL) for c in (F.col("yhat"), 7 * F.coalesce("units_ma_7", F.lit(0.0)))]
    trees, naive = got.join(features, ["store_id", "sku_id", "ds"]).agg(*wmape).first()
    assert got.count() == 6 * 28 and trees <= 1.05 * naive
