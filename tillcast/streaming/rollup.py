"""Incremental daily rollup of till lines with Structured Streaming.

Lines arrive in ingestion order and may be up to ``late_days`` days after
their sale day. The stateful aggregation keeps one running (sum, mean,
count) per store, SKU and day; the watermark on the sale day, delayed by
``late_days + 1`` days, lets Spark drop the state of days that can no
longer change, so state stays bounded by (series x late window).

Output mode is ``update``: each micro-batch emits the complete current
values of the days it changed. They are upserted into the published daily
table, which is partitioned by sale month: only the months a batch touched
are read, merged and written, so the cost of a batch is bounded by the late
window, not by the length of the history. Every batch writes its months to a
version folder of its own, and readers take the newest version of each month.
A batch that fails half-way leaves the earlier versions whole, and its replay
reads those and replaces only its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillcast import schema as S
from tillcast.operators.rollup import daily_rollup
from tillcast.session import path_exists
from tillcast.sources.tables import sales_lines

LATE_DAYS = 50
MONTH_COL, VERSION_COL = "sale_month", "version"
PUBLISHED = T.StructType(
    S.DAILY.fields + [T.StructField(VERSION_COL, T.LongType()), T.StructField(MONTH_COL, T.StringType())]
)


def line_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of till lines from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(S.POS_DAILY)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def streaming_daily_rollup(lines: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """The daily rollup of a line stream, with a watermark on the sale day."""
    sales = sales_lines(lines).withColumn("_day_ts", F.col("ds").cast("timestamp"))
    watermarked = sales.withWatermark("_day_ts", f"{late_days + 1} days")
    return daily_rollup(watermarked, keys=(*S.KEYS, "_day_ts")).drop("_day_ts")


def read_published(spark: SparkSession, daily_dir: str, before: int | None = None) -> DataFrame:
    """The newest version of each month (with its partition columns), of batches `before` one if given."""
    table = spark.read.schema(PUBLISHED).parquet(daily_dir)
    if before is not None:
        table = table.where(F.col(VERSION_COL) < before)
    # One row per month.
    newest = table.groupBy(MONTH_COL).agg(F.max(VERSION_COL).alias(VERSION_COL))
    return table.join(newest, [MONTH_COL, VERSION_COL], "left_semi")


def upsert_days(spark: SparkSession, changed: DataFrame, daily_dir: str, batch_id: int) -> None:
    """Publish new versions of the months in which days changed."""
    changed = changed.withColumn(MONTH_COL, F.date_format("ds", "yyyy-MM")).persist()
    try:
        # At most a few months per batch (the late window), more only on a backfill.
        months = [r[0] for r in changed.select(MONTH_COL).distinct().collect()]
        if not months:
            return
        merged = changed
        if path_exists(spark, daily_dir):
            existing = read_published(spark, daily_dir, batch_id).where(F.col(MONTH_COL).isin(months)).drop(VERSION_COL)
            kept = existing.join(changed.select(*S.KEYS, "ds"), [*S.KEYS, "ds"], "left_anti")
            merged = kept.unionByName(changed)
        merged.write.mode("overwrite").partitionBy(MONTH_COL).parquet(f"{daily_dir}/{VERSION_COL}={batch_id}")
    finally:
        changed.unpersist()


def start_rollup(lines: DataFrame, daily_dir: str, checkpoint_dir: str, late_days: int = LATE_DAYS,
                 available_now: bool = True) -> StreamingQuery:
    """Start the incremental rollup; every micro-batch updates ``daily_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_days(batch.sparkSession, batch, daily_dir, batch_id)

    writer = (
        streaming_daily_rollup(lines, late_days)
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_daily(spark: SparkSession, daily_dir: str) -> DataFrame:
    """The published daily table without its partition columns."""
    return read_published(spark, daily_dir).drop(MONTH_COL, VERSION_COL)
