"""Model-version registry: lookup of the version to serve, and gated publishing.

The registry is an append-only table of version rows. Lookups are
``max(struct(...))`` aggregates per display name, which combine partially
before the shuffle, so a name with very many versions costs no more than
any other. Names are compared exactly as stored.
"""

from __future__ import annotations

import datetime as dt
import logging
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.sinks import write_parquet

log = logging.getLogger("tillcast")

VERSION_ROW = (
    "version_id bigint, display_name string, version bigint, created_at timestamp_ntz, "
    "artifact_uri string, params string, wmape double, is_default boolean"
)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Newest version per display name: greatest version, then greatest version_id."""
    best = versions.groupBy("display_name").agg(
        F.max(F.struct("version", "version_id", "artifact_uri", "created_at", "wmape")).alias("b")
    )
    return best.select("display_name", "b.version", "b.version_id", "b.artifact_uri", "b.created_at", "b.wmape")


def serving_versions(versions: DataFrame) -> DataFrame:
    """Version to serve per name: newest default-marked version, else newest overall."""
    best = versions.groupBy("display_name").agg(
        F.max(F.struct("is_default", "version", "version_id", "artifact_uri")).alias("b")
    )
    return best.select(
        "display_name",
        "b.version",
        "b.artifact_uri",
        F.when(F.col("b.is_default"), F.lit("default")).otherwise(F.lit("latest")).alias("chosen_by"),
    )


def next_version(versions: DataFrame, display_name: str) -> tuple[int, int]:
    """(next version number, next version_id) for ``display_name``; 1 for a new name."""
    row = versions.agg(
        F.max(F.when(F.col("display_name") == F.lit(display_name), F.col("version"))).alias("v"),
        F.max("version_id").alias("id"),
    ).first()
    return (row["v"] or 0) + 1, (row["id"] or 0) + 1


def publish_if_passed(spark: SparkSession, versions: DataFrame, append_to: str, display_name: str,
                      passed: bool, wmape: float | None, artifact_uri: str,
                      save_model: Callable[[str], None], params: str = "{}") -> DataFrame:
    """Publish a model as the next version of ``display_name`` when the gate passed.

    Order matters for a reader that races the publish: the model is saved
    under its own, never reused ``artifact_uri`` first, and the version row
    is appended last. On a failed gate nothing is saved or appended. Returns
    the appended rows (zero or one). Assumes a single writer per registry.
    """
    if not passed:
        log.info("gate failed for %s: nothing published", display_name)
        return spark.createDataFrame([], VERSION_ROW)
    version, version_id = next_version(versions, display_name)
    save_model(artifact_uri)
    row = spark.createDataFrame(
        [(version_id, display_name, version, dt.datetime.now().replace(microsecond=0),
          artifact_uri, params, None if wmape is None else float(wmape), False)],
        VERSION_ROW,
    )
    write_parquet(row, append_to, mode="append", label="model_versions")
    log.info("published %s version %d at %s", display_name, version, artifact_uri)
    return row
