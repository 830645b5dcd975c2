"""Streaming jobs over a folder of input tables, run to completion.

Each job runs its stream with ``availableNow``, waits for it, and returns
the sink's content. Checkpoints and sinks are kept per input folder (and
per model), so running a job again resumes from its checkpoint: unchanged
input adds nothing, and new files in the input are processed once.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from tillcast import schema as S
from tillcast.plans.sales_jobs import AS_OF
from tillcast.plans.serving_jobs import served_model
from tillcast.session import path_exists, workspace
from tillcast.sources.tables import check_schema, input_files, table_path
from tillcast.streaming import ingest as SI
from tillcast.streaming import rollup as SR
from tillcast.streaming import scoring as SS

log = logging.getLogger("tillcast")


def _tag(*parts: str) -> str:
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def stream_source(table: str) -> str:
    """A pattern that matches the table only: streams take a pattern for single files and folders alike."""
    table = table.rstrip("/")
    return f"{table[:-1]}[{table[-1]}]"


def _stream_root(spark: SparkSession, table: str, name: str) -> str:
    """The folder of the stream's state: the latest one whose input files are all still as they were read."""
    now, top = input_files(spark, table), workspace(spark, "streams", name)
    generation = 0
    while path_exists(spark, f"{top}/{generation + 1}/inputs"):
        generation += 1
    seen = {tuple(r) for r in spark.read.parquet(f"{top}/{generation}/inputs").collect()} if generation else None
    if seen is None or not seen <= now:
        generation, seen = generation + 1, set()
    if now - seen:
        spark.createDataFrame(sorted(now - seen), "path string, size long, time long").write.mode("append").parquet(f"{top}/{generation}/inputs")
    return f"{top}/{generation}"


def stream_score(spark: SparkSession, data_dir: str, model_path: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Score the request log as a stream with a saved or the trained model; return all answers."""
    table = table_path(data_dir, "score_requests")
    check_schema(spark.read.parquet(table), S.SCORE_REQUESTS)
    model, model_path = served_model(spark, data_dir, model_path, as_of)
    root = _stream_root(spark, table, f"score-{_tag(data_dir, model_path)}")
    query = SS.start_scoring(SS.request_stream(spark, stream_source(table)), model, f"{root}/sink", f"{root}/checkpoint")
    query.awaitTermination()
    return SS.read_scored(spark, f"{root}/sink")


def stream_daily_rollup(spark: SparkSession, data_dir: str, late_days: int = SR.LATE_DAYS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the daily rollup from the line stream; return the published daily table."""
    table = table_path(data_dir, "pos_daily")
    check_schema(spark.read.parquet(table), S.POS_DAILY)
    # The key names the sink layout too, so a checkpoint of another layout is never resumed.
    root = _stream_root(spark, table, f"rollup-{_tag(data_dir, 'daily-by-version')}")
    lines = SR.line_stream(spark, stream_source(table), max_files_per_trigger=max_files_per_trigger)
    query = SR.start_rollup(lines, f"{root}/daily", f"{root}/checkpoint", late_days)
    query.awaitTermination()
    return SR.current_daily(spark, f"{root}/daily")


def stream_sales_ingest(spark: SparkSession, data_dir: str, late_days: int = SI.LATE_DAYS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in till lines as they arrive and return each line once, as it first came.

    Lines over ``late_days`` days late go to a table of their own. Logs how many there were, and how many repeats.
    """
    table = table_path(data_dir, "pos_daily")
    arrived = spark.read.parquet(table)
    check_schema(arrived, S.POS_DAILY)
    root = _stream_root(spark, table, f"ingest-{_tag(data_dir, str(late_days))}")
    SI.ingest(SR.line_stream(spark, stream_source(table), max_files_per_trigger=max_files_per_trigger), root, late_days)
    lines = SI.read_ingested(spark, root)
    late, kept = SI.read_ingested(spark, root, "late").count(), lines.count()
    log.info("of %d arrivals, %d were late and %d were repeats", arrived.count(), late, arrived.count() - late - kept)
    return lines
