"""Jobs that look across series: demand and forecasts by region and category, and model inputs from related series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.operators.reconciliation import reconcile
from tillcast.operators.rollup import daily_rollup, lookback_filter
from tillcast.plans.features import build_feature_table
from tillcast.plans.sales_jobs import AS_OF
from tillcast.session import cut_lineage, output_path
from tillcast.sources.sinks import write_parquet
from tillcast.sources.tables import read_pos_daily, read_products, read_stores, sales_lines

UNKNOWN = "unknown"


def with_groups(daily: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's ``region`` and ``category``: those of the latest registration, 'unknown' without one."""
    region = stores.groupBy("store_id").agg(F.max(F.struct("store_key", "region"))["region"].alias("region"))
    category = products.groupBy("sku_id").agg(F.max(F.struct("product_key", "category"))["category"].alias("category"))
    return (
        daily.join(region, "store_id", "left").join(category, "sku_id", "left")
        .fillna(UNKNOWN, ["region", "category"])
    )


def _grouped_daily(spark: SparkSession, data_dir: str, pos: DataFrame | None = None) -> DataFrame:
    daily = daily_rollup(sales_lines(pos or read_pos_daily(spark, data_dir))).select(*S.KEYS, "ds", "units")
    return with_groups(daily, read_stores(spark, data_dir), read_products(spark, data_dir))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units and active series in total, per region, per category, and per region and category.

    The finest level is summed first, so only its few rows are expanded to the other levels.
    """
    return _levels(_grouped_daily(spark, data_dir))


def _levels(daily: DataFrame) -> DataFrame:
    finest = daily.groupBy("region", "category", "ds").agg(F.sum("units").alias("units"), F.count("*").alias("n_series"))
    levels = finest.groupingSets(
        [["ds"], ["ds", "region"], ["ds", "category"], ["ds", "region", "category"]], "ds", "region", "category"
    ).agg(
        F.sum("units").alias("units"), F.sum("n_series").alias("n_series"),
        F.grouping("region").alias("all_regions"), F.grouping("category").alias("all_categories"),
    )
    level = (
        F.when((F.col("all_regions") == 1) & (F.col("all_categories") == 1), "total")
        .when(F.col("all_categories") == 1, "region").when(F.col("all_regions") == 1, "category").otherwise("region_category")
    )
    return levels.select(level.alias("level"), "region", "category", "ds", "units", "n_series")


def _last_week(daily: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Units that all series of a group sold in the seven calendar days before each of its days."""
    week = Window.partitionBy(*keys).orderBy(F.unix_date("ds")).rangeBetween(-7, -1)
    per_day = daily.groupBy(*keys, "ds").agg(F.sum("units").alias("units"))
    return per_day.select(*keys, "ds", F.coalesce(F.sum("units").over(week), F.lit(0.0)).alias(name))


def cross_series_features(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """For every feature row, last week's units of its category in the store, and of its SKU in the region.

    A value is NULL where the category or region is unknown.
    """
    pos = read_pos_daily(spark, data_dir)
    daily = _grouped_daily(spark, data_dir, lookback_filter(pos, as_of, S.LOOKBACK_DAYS + 7))  # the features' days and the week before
    rows = with_groups(
        build_feature_table(pos, as_of).select(*S.KEYS, "ds"),
        read_stores(spark, data_dir), read_products(spark, data_dir),
    )
    in_store = _last_week(daily.where(F.col("category") != UNKNOWN), ["store_id", "category"], "store_category_units_7")
    in_region = _last_week(daily.where(F.col("region") != UNKNOWN), ["sku_id", "region"], "region_sku_units_7")
    return (
        rows.join(in_store, ["store_id", "category", "ds"], "left").join(in_region, ["sku_id", "region", "ds"], "left")
        .select(*S.KEYS, "ds", "store_category_units_7", "region_sku_units_7")
    )


#: Days forecast, days that tell a group's level, and days that tell how its demand spreads over the week.
AHEAD, RECENT, WEEKDAY_HISTORY = 28, 28, 182


def _outlook(rows: DataFrame, keys: list[str], as_of: dt.date) -> DataFrame:
    """Forecast each group's days after ``as_of`` from its own daily rows up to then, beside what it sold (``y``).

    A day gets the mean of the group's last four weeks, times the share that its weekday had over half a year. One
    average day is added to each weekday, which steadies young groups.
    """
    age, units = F.date_diff(F.lit(as_of), F.col("ds")), F.coalesce("units", F.lit(0.0))

    def sold(days: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(days, units)), F.lit(0.0))

    past = age.between(0, WEEKDAY_HISTORY - 1)
    groups = rows.groupBy(*keys).agg(
        F.min("ds").alias("first"), sold(age.between(0, RECENT - 1)).alias("recent"),
        F.array(*[sold(past & (F.weekday("ds") == d)) for d in range(7)]).alias("weekdays"), sold(past).alias("all"),
        F.map_from_entries(F.collect_list(F.when(age.between(-AHEAD, -1), F.struct("ds", units)))).alias("later"),
    )
    mean = F.col("recent") / F.least(F.lit(RECENT), F.date_diff(F.lit(as_of), "first") + 1)
    share = (F.get("weekdays", F.weekday("ds")) + F.col("mean")) / (F.col("all") + 7 * F.col("mean"))
    usual = F.when((F.col("all") > 0) & (F.col("mean") >= 0), share).otherwise(1 / 7)
    days = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=AHEAD)))
    return groups.withColumn("mean", mean).withColumn("ds", F.explode(days)).select(
        *keys, "ds", F.coalesce(F.try_element_at("later", "ds"), F.lit(0.0)).alias("y"), (7 * F.col("mean") * usual).alias("yhat_base")
    )


def reconciled_forecast(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, dest: str | None = None) -> DataFrame:
    """Forecast four weeks at every level, from the total to single series, so that all levels add up.

    ``yhat_base`` is a group's forecast from its own history; ``yhat`` adds up across levels and lies as close to it as
    possible. ``y`` is what was sold. ``as_of`` is 28 days before the last sale day unless given; series that first sold
    later take no part. Writes the forecast table, to ``dest`` if given.
    """
    daily = _grouped_daily(spark, data_dir)
    if as_of is None:
        last = read_pos_daily(spark, data_dir).agg(F.max(F.to_date("sale_date"))).first()[0]
        as_of = (last or dt.date(1970, 3, 1)) - dt.timedelta(days=AHEAD)
    started = F.min("ds").over(Window.partitionBy(*S.KEYS)) <= F.lit(as_of)
    daily = cut_lineage(daily.withColumn("started", started).where("started").drop("started"))
    nodes = ["level", "region", "category", *S.KEYS]
    no_series = {k: F.lit(None).cast("string") for k in S.KEYS}
    forecasts = _outlook(daily.withColumn("level", F.lit("series")), nodes, as_of).unionByName(
        _outlook(_levels(daily), nodes[:3], as_of).withColumns(no_series)
    )
    dest = dest or output_path(spark, "tables", "reconciled_forecast", data_dir)
    write_parquet(reconcile(cut_lineage(forecasts)).select(*nodes, "ds", "y", "yhat_base", "yhat"), dest, label="reconciled_forecast")
    return spark.read.parquet(dest)
