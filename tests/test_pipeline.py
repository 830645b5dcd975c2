"""Training pipeline publish laws, exports and SQL materialisation."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tillcast import schema as S
from tillcast.plans import sales_jobs as SJ
from tillcast.sources.tables import read_pos_daily


def test_parquet_export_laws(spark, sf0001, scratch_dir):
    dest = f"{scratch_dir}/export"
    first = SJ.parquet_export(spark, sf0001, dest=dest).first().rows_written
    again = SJ.parquet_export(spark, sf0001, dest=dest).first().rows_written
    back = spark.read.parquet(dest)
    assert first == again == back.count()
    assert tuple(back.columns) == S.FEATURE_COLUMNS
    expected = SJ.feature_table(spark, sf0001, dest=f"{scratch_dir}/features")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_sql_materialize_replaces_contents(spark, sf0001):
    once = SJ.sql_materialize(spark, sf0001, dest_table="materialize_check", runs=1).count()
    twice = SJ.sql_materialize(spark, sf0001, dest_table="materialize_check", runs=2).count()
    assert once == twice == SJ.feature_table_sql(spark, sf0001).count()


def test_schema_check_rejects_retyped_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pos_daily.parquet")
    # Made-up sales table with a units column of the wrong type.
    spark.createDataFrame([(1, "S", "K", "2024-01-01 00:00:00", "2", 1.0, 0, "2024-01-01 00:00:00")],
                          "txn_id bigint, store_id string, sku_id string, sale_date string, units_sold string, "
                          "unit_price double, promo_flag int, ingested_at string").write.parquet(path)
    with pytest.raises(ValueError, match="units_sold"):
        read_pos_daily(spark, scratch_dir)
