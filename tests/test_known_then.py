"""Features from only the lines that had arrived equal the feature table of those lines, day by day."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tests.compare import compare
from tillcast import schema as S
from tillcast.plans.features import build_feature_table
from tillcast.plans.sales_jobs import AS_OF, feature_table, features_as_known
from tillcast.sources.tables import read_pos_daily


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_each_day_equals_the_feature_table_of_that_time(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    pos = read_pos_daily(spark, data_dir).persist()
    days = [dt.date(2024, 2, 20), dt.date(2024, 9, 3), dt.date(2025, 6, 14), dt.date(2025, 12, 31)]
    expected = reduce(lambda a, b: a.unionByName(b), [
        build_feature_table(pos.where(F.col("ingested_at") < F.lit(d + dt.timedelta(days=2))), AS_OF).where(F.col("ds") == F.lit(d)) for d in days
    ]).toPandas()
    got = features_as_known(spark, data_dir)
    assert tuple(got.columns) == S.FEATURE_COLUMNS and len(expected) > 5
    assert compare(got.where(F.col("ds").isin(days)), expected) is None
    pos.unpersist()


def test_punctual_lines_give_the_feature_table(spark, sf0001, scratch_dir):
    pos = read_pos_daily(spark, sf0001)
    pos.withColumn("ingested_at", F.col("sale_date")).write.parquet(f"{scratch_dir}/pos_daily.parquet")
    assert compare(features_as_known(spark, scratch_dir), feature_table(spark, scratch_dir).toPandas()) is None
    pos.limit(0).write.mode("overwrite").parquet(f"{scratch_dir}/none/pos_daily.parquet")
    assert features_as_known(spark, f"{scratch_dir}/none").isEmpty()
