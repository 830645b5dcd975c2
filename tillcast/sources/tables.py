"""Readers for the input tables, each checked against its declared schema.

The check looks at the Parquet footer only, so a table with a missing or
retyped column fails before any row is read. Readers return the declared
columns in declared order; Catalyst prunes what later steps do not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast import schema as S


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_files(spark: SparkSession, table: str) -> set[tuple[str, int, int]]:
    """Path, size and time of the table's files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(table)
    listed, found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(place, True), set()
    while listed.hasNext():
        f = listed.next()
        if f.getPath().getName()[0] not in "._":
            found.add((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return found


def check_schema(df: DataFrame, declared: T.StructType, optional: tuple[str, ...] = ()) -> None:
    """Raise ``ValueError`` when a declared column is missing or has another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            if field.name not in optional:
                problems.append(f"missing column {field.name!r}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError("table does not match its declared schema: " + "; ".join(problems))


def read_checked(
    spark: SparkSession, path: str, declared: T.StructType, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Read a Parquet table, check it, and return the declared columns in order.

    Optional columns absent from the file are added as typed NULL columns, so
    the result schema never depends on which writer produced the file.
    """
    df = spark.read.parquet(path)
    check_schema(df, declared, optional)
    present = set(df.columns)
    return df.select(
        *[
            F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def read_pos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "pos_daily"), S.POS_DAILY)


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "forecasts"), S.FORECASTS, S.FORECAST_OPTIONAL)


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "score_requests"), S.SCORE_REQUESTS)


def read_model_versions(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, S.MODEL_VERSIONS)


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "stores"), S.STORES)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "products"), S.PRODUCTS)


def read_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "run_configs"), S.RUN_CONFIGS)


def sales_lines(pos: DataFrame) -> DataFrame:
    """Normalise till lines: keys as stored, the sale day as ``ds``, NaN as NULL.

    One row per input row; repeated and late lines are kept, since every
    line counts toward demand.
    """
    return pos.select(
        F.col("store_id"),
        F.col("sku_id"),
        F.to_date("sale_date").alias("ds"),
        nan_to_null("units_sold").alias("units_sold"),
        nan_to_null("unit_price").alias("unit_price"),
        F.col("promo_flag"),
    )


def forecast_rows(forecasts: DataFrame) -> DataFrame:
    """Stored forecasts with NaN forecasts and bounds as NULL, ``created_at`` dropped."""
    return forecasts.select(
        "run_id",
        "model",
        "store_id",
        "sku_id",
        "ds",
        nan_to_null("yhat").alias("yhat"),
        nan_to_null("yhat_lower").alias("yhat_lower"),
        nan_to_null("yhat_upper").alias("yhat_upper"),
    )
