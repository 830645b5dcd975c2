"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import compare
from tillcast import schema as S
from tillcast.operators.rollup import daily_rollup
from tillcast.plans.stream_jobs import stream_sales_ingest
from tillcast.plans.profile_jobs import sales_dedup
from tillcast.sources.synthetic import synthetic_demand
from tillcast.sources.tables import read_pos_daily, sales_lines
from tillcast.streaming import ingest as SI
from tillcast.streaming import rollup as SR


def _write_parts(df, order_col, folder, n_parts):
    """Split ``df`` by arrival order into ``n_parts`` Parquet files, written one after another."""
    ranked = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n_parts + 1):
        path = f"{folder}/part-{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_rollup_stream_with_restart_equals_batch(spark, sf0001, scratch_dir):
    pos = read_pos_daily(spark, sf0001)
    staged = f"{scratch_dir}/staged"
    _write_parts(pos, "ingested_at", staged, 3)
    inbox = f"{scratch_dir}/inbox"
    daily_dir, checkpoint = f"{scratch_dir}/daily", f"{scratch_dir}/checkpoint"

    def run_once():
        lines = SR.line_stream(spark, inbox, file_glob="*.parquet", max_files_per_trigger=1)
        SR.start_rollup(lines, daily_dir, checkpoint).awaitTermination()

    for i in (1, 2):  # two parts arrive, then the job stops
        spark.read.parquet(f"{staged}/part-{i}").write.mode("append").parquet(inbox)
    run_once()
    spark.read.parquet(f"{staged}/part-3").write.mode("append").parquet(inbox)
    run_once()  # restart from the checkpoint
    run_once()  # nothing new: nothing changes
    streamed = SR.current_daily(spark, daily_dir)
    batch = daily_rollup(sales_lines(pos)).toPandas()
    assert compare(streamed.select(*batch.columns), batch) is None


def test_each_line_is_taken_in_once_across_restarts(spark, sf0001, scratch_dir):
    pos = read_pos_daily(spark, sf0001)
    sold = dt.datetime(2025, 3, 1, 12)
    made_up = [
        (-1, "S1", "K1", sold, None, None, None, sold + dt.timedelta(days=50)),  # just in time
        (-2, "S1", "K1", sold, 1.0, 1.0, 0, sold + dt.timedelta(days=50, seconds=1)),  # too late, twice
        (-2, "S1", "K1", sold, 1.0, 1.0, 0, sold + dt.timedelta(days=51)),
        (-3, "S1", "K1", sold, 2.0, 1.0, 0, sold + dt.timedelta(days=1)),  # again after some time, then too late
        (-3, "S1", "K1", sold, 3.0, 1.0, 0, sold + dt.timedelta(days=40)),
        (-3, "S1", "K1", sold, 4.0, 1.0, 0, sold + dt.timedelta(days=60)),
        (-3, "S1", "K1", sold + dt.timedelta(hours=1), 5.0, 1.0, 0, sold + dt.timedelta(days=41)),  # another line
    ]
    arrivals = pos.unionByName(spark.createDataFrame(made_up, S.POS_DAILY)).persist()
    staged, inbox, root = (f"{scratch_dir}/{name}" for name in ("staged", "inbox", "root"))
    for i, part in enumerate(_write_parts(arrivals, "ingested_at", staged, 6)):
        spark.read.parquet(part).write.mode("append").parquet(inbox)
        if i in (1, 2, 5):
            SI.ingest(SR.line_stream(spark, inbox, file_glob="*.parquet", max_files_per_trigger=1), root)
    SI.ingest(SR.line_stream(spark, inbox, file_glob="*.parquet"), root)  # nothing new
    lines, late = SI.read_ingested(spark, root), SI.read_ingested(spark, root, "late")
    first = Window.partitionBy("txn_id", "sale_date").orderBy("ingested_at")
    expected = arrivals.where("ingested_at <= sale_date + interval 50 days").withColumn("n", F.row_number().over(first)).where("n = 1").drop("n")
    assert compare(lines, expected.toPandas()) is None
    assert sorted(r.txn_id for r in late.collect()) == [-3, -2, -2]
    assert {(r.txn_id, r.units_sold) for r in lines.where("txn_id < 0").collect()} == {(-1, None), (-3, 2.0), (-3, 5.0)}


def test_ingested_lines_agree_with_the_batch_count(spark, sf0001):
    lines = stream_sales_ingest(spark, sf0001)
    daily = lines.groupBy("store_id", "sku_id", F.to_date("sale_date").alias("ds")).agg(F.count("*").alias("lines"), F.sum("units_sold").alias("units"))
    assert compare(daily, sales_dedup(spark, sf0001).select(*daily.columns).toPandas()) is None
