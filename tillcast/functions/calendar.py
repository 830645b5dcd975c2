"""Calendar fields of a date column and the US federal holiday calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ds: Column | str) -> Column:
    """1-7 with Sunday = 1 and Saturday = 7."""
    return F.dayofweek(_col(ds)).cast("int")


def iso_week(ds: Column | str) -> Column:
    """ISO-8601 week, 1-53: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(ds)).cast("int")


def sunday_week(ds: Column | str) -> Column:
    """Sunday-start week, 0-53; days before the year's first Sunday are week 0."""
    d = _col(ds)
    return ((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def month_of_year(ds: Column | str) -> Column:
    return F.month(_col(ds)).cast("int")


def is_weekend(ds: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.dayofweek(_col(ds)).isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("int")


def calendar_columns(ds: Column | str = "ds", week: str = "iso") -> list[Column]:
    """``dow``, ``week_of_year``, ``month_of_year`` and ``is_weekend`` of ``ds``.

    ``week`` is ``"iso"`` (ISO weeks) or ``"sunday"`` (the SQL file's weeks).
    """
    if week not in ("iso", "sunday"):
        raise ValueError(f"week must be 'iso' or 'sunday', not {week!r}")
    wk = iso_week(ds) if week == "iso" else sunday_week(ds)
    return [
        day_of_week(ds).alias("dow"),
        wk.alias("week_of_year"),
        month_of_year(ds).alias("month_of_year"),
        is_weekend(ds).alias("is_weekend"),
    ]


# US federal holidays. Fixed-date ones: (name, month, day).
FIXED_HOLIDAYS = (
    ("new_year", 1, 1),
    ("juneteenth", 6, 19),
    ("independence_day", 7, 4),
    ("veterans_day", 11, 11),
    ("christmas", 12, 25),
)
# Weekday-rule ones: (name, month, weekday, n); n = -1 means the last one.
WEEKDAY_HOLIDAYS = (
    ("mlk_day", 1, "Mon", 3),
    ("presidents_day", 2, "Mon", 3),
    ("memorial_day", 5, "Mon", -1),
    ("labor_day", 9, "Mon", 1),
    ("columbus_day", 10, "Mon", 2),
    ("thanksgiving", 11, "Thu", 4),
)


def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    if n > 0:
        # next_day is strictly after its argument, so start the day before the 1st.
        first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), weekday)
        return F.date_add(first, 7 * (n - 1))
    last_of_month = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(last_of_month, 7), weekday)


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One row per (ds, holiday) for the years ``first_year``..``last_year``.

    A fixed-date holiday on a Saturday adds ``<name>_observed`` on the Friday
    before, and on a Sunday on the Monday after. The table has at most 16 rows
    per year, so it is small enough to broadcast whatever the sales volume.
    """
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    y = F.col("year")
    entries = []
    for name, month, day in FIXED_HOLIDAYS:
        d = F.make_date(y, F.lit(month), F.lit(day))
        entries.append(F.struct(d.alias("ds"), F.lit(name).alias("holiday")))
        dow = F.dayofweek(d)
        observed = F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_add(d, 1))
        entries.append(F.struct(observed.alias("ds"), F.lit(f"{name}_observed").alias("holiday")))
    for name, month, weekday, n in WEEKDAY_HOLIDAYS:
        entries.append(
            F.struct(_nth_weekday(y, month, weekday, n).alias("ds"), F.lit(name).alias("holiday"))
        )
    return (
        years.select(F.explode(F.array(*entries)).alias("h"))
        .select("h.ds", "h.holiday")
        .where(F.col("ds").isNotNull())
    )
