"""The seeded synthetic panel and the smoke configuration's row counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.plans.features import features_from_daily
from tillcast.plans.training import build_training_frame
from tillcast.sources.synthetic import synthetic_demand


def test_panel_shape_and_ranges(spark):
    panel = synthetic_demand(spark)
    assert panel.count() == 6480
    assert panel.columns == ["store_id", "sku_id", "ds", "t", "units", "avg_price", "promo_touches"]
    keys = {(r.store_id, r.sku_id) for r in panel.select(*S.KEYS).distinct().collect()}
    assert keys == {(f"S{s:02d}", f"K{k:03d}") for s in range(3) for k in range(4)}
    stats = panel.agg(F.min("units"), F.min("ds"), F.max("ds"), F.avg("promo_touches"),
                      F.count_if(F.col("units") != F.round("units")), F.count_if(F.col("avg_price").isNull())).first()
    assert stats[0] >= 0 and stats[1] == dt.date(2021, 1, 1) and stats[2] == dt.date(2022, 6, 24)
    assert 0.05 < stats[3] < 0.11 and stats[4] == 0 and stats[5] == 0


def test_same_table_for_any_partitioning(spark):
    a = sorted(synthetic_demand(spark, partitions=1).collect())
    b = sorted(synthetic_demand(spark, partitions=7).collect())
    assert a == b
    assert sorted(synthetic_demand(spark, seed=43).collect()) != a


def test_smoke_configuration_row_counts(spark):
    features = features_from_daily(synthetic_demand(spark).drop("t"))
    assert features.count() == 6144
    assert features.agg(F.min("ds"), F.max("ds")).first() == (dt.date(2021, 1, 29), dt.date(2022, 6, 24))
    assert features.where(F.greatest(*[F.col(c).isNull() for c in features.columns])).count() == 0
    placeholder = build_training_frame(features, labeller="placeholder")
    assert placeholder.cutoff == dt.date(2022, 5, 26)
    assert (placeholder.train.count(), placeholder.holdout.count()) == (5724, 336)
    hold = placeholder.holdout.agg(F.min("ds"), F.max("ds")).first()
    assert hold == (dt.date(2022, 5, 27), dt.date(2022, 6, 23))
    forward = build_training_frame(features)
    assert forward.cutoff == dt.date(2022, 5, 20)
    assert (forward.train.count(), forward.holdout.count()) == (5724, 336)


def test_small_fixture(spark):
    features = features_from_daily(synthetic_demand(spark, 2, 2, 220, seed=7).drop("t"))
    assert tuple(features.columns) == S.FEATURE_COLUMNS
    assert features.select(*S.KEYS).distinct().count() == 4
    assert features.count() == 4 * (220 - 28)
