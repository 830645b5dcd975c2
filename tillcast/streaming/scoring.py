"""Continuous scoring of the request log with Structured Streaming.

Each micro-batch is decoded, mapped to model inputs, scored and answered
exactly as the batch job does (``operators.requests.answer_requests``); no
state is kept between requests. Results go to ``<sink>/batch_id=<n>``,
written in overwrite mode, so a micro-batch replayed after a failure
replaces its own output instead of adding to it: with the checkpoint, the
sink holds every log row exactly once across stops and restarts.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast import schema as S
from tillcast.operators.requests import answer_requests, decode_requests
from tillcast.operators import gbt as G

log = logging.getLogger("tillcast")


def request_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of request-log rows from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(S.SCORE_REQUESTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_scoring(stream: DataFrame, model: PipelineModel, sink_dir: str, checkpoint_dir: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the scoring query; the model is loaded once and reused by every batch."""

    def score_items(items: DataFrame) -> DataFrame:
        return G.score(model, items, list(items.columns))

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers = answer_requests(decode_requests(batch), score_items)
        answers.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_scored(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Everything the scoring stream has answered so far."""
    return spark.read.parquet(sink_dir).drop("batch_id")
