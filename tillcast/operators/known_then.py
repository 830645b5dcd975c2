"""Model inputs as they could be computed at the time, from only the till lines that had arrived by then."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import schema as S
from tillcast.functions.calendar import calendar_columns
from tillcast.operators.rollup import lookback_filter
from tillcast.operators.series import warmup_filter
from tillcast.sources.tables import nan_to_null

_LAGS = [f"units_lag_{k}" for k in S.LAG_STEPS]
_MEANS = [f"units_ma_{n}" for n in S.MA_WINDOWS]
_OWN = ["units", "avg_price", "promo_touches"]
_BACK = max(*S.LAG_STEPS, *S.MA_WINDOWS)


def _history(parts: pd.DataFrame) -> pd.DataFrame:
    """Lags and means of one series, from each day's units by the day since when they are known (``day``, ``known``)."""
    parts = parts.sort_values(["known", "day"], ignore_index=True)
    days, place = np.unique(parts["day"], return_inverse=True)
    known, amounts = parts["known"].to_numpy(), parts["units"].to_numpy(float)
    units, seen = np.full(len(days), np.nan), np.zeros(len(days), bool)
    on_time = np.flatnonzero(known == parts["day"].to_numpy())
    back = np.full((len(on_time), _BACK), np.nan)  # column k - 1: units k rows back, as known on the row's day
    at = 0
    for row, part in enumerate(on_time):
        while at < len(known) and known[at] <= known[part]:
            if not np.isnan(amounts[at]):
                units[place[at]] = amounts[at] + np.nan_to_num(units[place[at]])
            seen[place[at]] = True
            at += 1
        earlier = np.flatnonzero(seen[: place[part]])[: -_BACK - 1 : -1]
        back[row, : len(earlier)] = units[earlier]
    out = parts.loc[on_time, [*S.KEYS, "day", *_OWN]]
    for name, k in zip(_LAGS, S.LAG_STEPS, strict=True):
        out[name] = back[:, k - 1]
    for name, n in zip(_MEANS, S.MA_WINDOWS, strict=True):
        count = (~np.isnan(back[:, :n])).sum(axis=1)
        out[name] = np.where(count > 0, np.nansum(back[:, :n], axis=1) / np.maximum(count, 1), np.nan)
    return out


def features_known_then(pos: DataFrame, as_of: dt.date | str, lookback_days: int = S.LOOKBACK_DAYS, delay_days: int = 1) -> DataFrame:
    """The feature table's rows, each built from only the lines that arrived up to ``delay_days`` after its own day.

    Lines are first summed per series, sale day and day since when they are known, so what a task gets of a series is
    bounded by the calendar and by how late lines come, however many lines there are. A day without a line by then has
    no row, and it is no row back for later days until a line of it arrives.
    """
    ds = F.to_date("sale_date")
    known = F.greatest(ds, F.date_sub(F.to_date("ingested_at"), delay_days))
    parts = lookback_filter(pos, as_of, lookback_days).groupBy(*S.KEYS, F.unix_date(ds).alias("day"), F.unix_date(known).alias("known")).agg(
        F.sum(nan_to_null("units_sold")).alias("units"), F.avg(nan_to_null("unit_price")).alias("avg_price"),
        F.sum("promo_flag").cast("double").alias("promo_touches"),
    )
    numbers = [f"{c} double" for c in (*_OWN, *_LAGS, *_MEANS)]
    rows = parts.groupBy(*S.KEYS).applyInPandas(_history, ", ".join([*(f"{k} string" for k in S.KEYS), "day int", *numbers]))
    rows = rows.withColumns({"ds": F.date_from_unix_date("day"), "promo_touches": F.col("promo_touches").cast("long")})
    return warmup_filter(rows.select(*S.KEYS, "ds", *_OWN, *_LAGS, *_MEANS, *calendar_columns("ds", "iso")))
