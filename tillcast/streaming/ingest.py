"""Taking in till lines as they arrive: each line once, and late ones in a table of their own.

A line is a ``txn_id`` and ``sale_date``; whatever else arrives under them is a repeated delivery. Spark's state
remembers the lines seen, and a watermark on the sale time lets it forget them once any further delivery would be late.
So the state is bounded by the lines of the late window. It relies on lines arriving in the order of ``ingested_at``
and not being dated more than a day after their arrival, as such a date would close the days before it too early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast import schema as S
from tillcast.session import path_exists

LATE_DAYS = 50
_FIELDS = [f.name for f in S.POS_DAILY if f.name not in ("txn_id", "sale_date", "ingested_at")]


def is_late(late_days: int = LATE_DAYS) -> Column:
    """Whether a line arrived more than ``late_days`` times 24 hours after its sale."""
    return F.col("ingested_at") > F.col("sale_date") + F.make_dt_interval(F.lit(late_days))


def first_arrivals(lines: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """The lines of a stream that are seen for the first time, each as it first arrived; late ones are left out.

    ``since`` is the time of the batch that first held a line, so that later batches can tell a repeat.
    """
    timely = lines.where(~is_late(late_days)).withColumns({"sold": F.col("sale_date").cast("timestamp"), "batch_time": F.current_timestamp()})
    first = timely.withWatermark("sold", f"{late_days + 2} days").groupBy("txn_id", "sale_date", "sold").agg(
        F.min(F.struct("ingested_at", *_FIELDS)).alias("line"), F.min("batch_time").alias("since")
    )
    return first.where(F.col("since") == F.current_timestamp()).select("txn_id", "sale_date", "line.*").select(*S.POS_DAILY.names)


def _start(rows: DataFrame, mode: str, table: str, checkpoint: str) -> StreamingQuery:
    """Write every batch to a folder of its own, which a repeated batch replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def ingest(lines: DataFrame, root: str, late_days: int = LATE_DAYS) -> None:
    """Take in all lines that have arrived since the last run, into the tables ``lines`` and ``late`` under ``root``."""
    for query in (
        _start(first_arrivals(lines, late_days), "update", f"{root}/lines", f"{root}/checkpoints/lines"),
        _start(lines.where(is_late(late_days)), "append", f"{root}/late", f"{root}/checkpoints/late"),
    ):
        query.awaitTermination()


def read_ingested(spark: SparkSession, root: str, table: str = "lines") -> DataFrame:
    """The lines taken in so far, or the ``late`` ones."""
    path = f"{root}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], S.POS_DAILY)
    return spark.read.schema(S.POS_DAILY).parquet(path).select(*S.POS_DAILY.names)
