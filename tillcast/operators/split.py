"""Time split, label cleaning and training-frame validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import schema as S


def max_date(df: DataFrame, col: str = "ds") -> dt.date | None:
    """Largest date of a column over the whole frame (one scalar to the driver)."""
    return df.agg(F.max(col)).first()[0]


def split_cutoff(df: DataFrame, holdout_days: int = S.HOLDOUT_DAYS, col: str = "ds") -> dt.date | None:
    """The split date: the frame's largest ``ds`` minus ``holdout_days`` calendar days."""
    last = max_date(df, col)
    return None if last is None else last - dt.timedelta(days=holdout_days)


def split_column(cutoff: dt.date | None, gap_days: int = 0, col: str = "ds") -> F.Column:
    """'train' up to ``cutoff - gap_days``, 'holdout' after ``cutoff``, else NULL."""
    if cutoff is None:
        return F.lit(None).cast("string")
    c = F.col(col)
    return (
        F.when(c <= F.lit(cutoff - dt.timedelta(days=gap_days)), F.lit("train"))
        .when(c > F.lit(cutoff), F.lit("holdout"))
    )


def time_split(df: DataFrame, cutoff: dt.date | None, gap_days: int = 0) -> DataFrame:
    """Add ``split``; rows inside a positive gap are dropped."""
    return df.withColumn("split", split_column(cutoff, gap_days)).where(F.col("split").isNotNull())


def is_missing(col: str) -> F.Column:
    """NULL or NaN."""
    c = F.col(col)
    return c.isNull() | F.isnan(c)


def drop_unlabelled(df: DataFrame, label: str = S.LABEL_COL) -> DataFrame:
    """Keep rows whose label is neither NULL nor NaN."""
    return df.where(~is_missing(label))


def validation_report(df: DataFrame, inputs: tuple[str, ...] = S.MODEL_INPUTS,
                      target: str = S.LABEL_COL) -> DataFrame:
    """One row: absent checked columns (in order), bad target count, and validity.

    Missing feature values are allowed; only the target must be present.
    """
    checked = list(inputs) + [target]
    missing = [c for c in checked if c not in df.columns]
    missing_col = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    if target in df.columns:
        bad = F.count_if(is_missing(target))
    else:
        bad = F.lit(0).cast("long")
    return df.agg(bad.cast("long").alias("bad_targets")).select(
        missing_col.alias("missing_columns"),
        F.coalesce(F.col("bad_targets"), F.lit(0).cast("long")).alias("bad_targets"),
        ((F.size(missing_col) == 0) & (F.coalesce(F.col("bad_targets"), F.lit(0)) == 0)).alias("valid"),
    )


def assert_valid(df: DataFrame, inputs: tuple[str, ...] = S.MODEL_INPUTS, target: str = S.LABEL_COL) -> dict:
    """Raise ``ValueError`` naming the problem when the frame is not a valid training frame."""
    row = validation_report(df, inputs, target).first()
    if not row["valid"]:
        problems = []
        if row["missing_columns"]:
            problems.append("missing columns: " + ", ".join(row["missing_columns"]))
        if row["bad_targets"]:
            problems.append(f"{row['bad_targets']} rows with a NULL or NaN {target}")
        raise ValueError("invalid training frame: " + "; ".join(problems))
    return row.asDict()
