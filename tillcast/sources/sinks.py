"""Writers that replace a destination and report how many rows they wrote.

The row count is collected with ``DataFrame.observe`` during the write
itself, so reporting it costs no second pass over the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("tillcast")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", label: str = "table") -> int:
    """Write ``df`` as Parquet to ``path`` (replacing it by default); return the row count."""
    obs = Observation(f"write:{label}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows of %s to %s", rows, label, path)
    return rows


def write_table(df: DataFrame, name: str, path: str) -> int:
    """Replace catalog table ``name`` stored at ``path`` with ``df``; return the row count."""
    obs = Observation(f"table:{name}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .saveAsTable(name)
    )
    rows = int(obs.get["rows"])
    log.info("replaced table %s with %d rows", name, rows)
    return rows


def count_frame(spark: SparkSession, **counts: int) -> DataFrame:
    """A one-row frame of named BIGINT counts, as returned by write steps."""
    names = list(counts)
    return spark.createDataFrame([tuple(int(counts[n]) for n in names)], ", ".join(f"{n} bigint" for n in names))
