"""DuckDB SQL that states what the deterministic jobs return.

Each constant is a complete query over the input tables registered as
views under their own names (``pos_daily``, ``forecasts``,
``model_versions``, ``run_configs``). Tests run them over the same folders
and compare with the Spark jobs. Parameters are the jobs' defaults:
as-of day 2025-12-31, lookback 730 days (180 for exploration), horizon 7,
holdout 28 days, gate threshold 0.35, MAPE floor 1.0.
"""

# Normalised till lines: sale day as a date, NaN as NULL.
_SALES = """
sales AS (
  SELECT store_id, sku_id, CAST(sale_date AS DATE) AS ds,
         CASE WHEN isnan(units_sold) THEN NULL ELSE units_sold END AS units_sold,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
         promo_flag
  FROM pos_daily
)"""

# One row per store, SKU and day over all lines.
_DAILY = _SALES + """,
daily AS (
  SELECT store_id, sku_id, ds, SUM(units_sold) AS units, AVG(unit_price) AS avg_price,
         CAST(SUM(promo_flag) AS BIGINT) AS promo_touches
  FROM sales GROUP BY store_id, sku_id, ds
)"""


def _features(ma_short: int = 7, ma_long: int = 28, week: str = "iso") -> str:
    week_expr = (
        "CAST(weekofyear(ds) AS INTEGER)"
        if week == "iso"
        else "CAST((dayofyear(ds) + 7 - (dayofweek(ds) + 1)) // 7 AS INTEGER)"
    )
    return _SALES + f""",
fbase AS (
  SELECT store_id, sku_id, ds, SUM(units_sold) AS units, AVG(unit_price) AS avg_price,
         CAST(SUM(promo_flag) AS BIGINT) AS promo_touches
  FROM sales WHERE ds BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
  GROUP BY store_id, sku_id, ds
),
fall AS (
  SELECT store_id, sku_id, ds, units, avg_price, promo_touches,
         LAG(units, 1) OVER w AS units_lag_1, LAG(units, 7) OVER w AS units_lag_7,
         LAG(units, 14) OVER w AS units_lag_14, LAG(units, 28) OVER w AS units_lag_28,
         AVG(units) OVER (PARTITION BY store_id, sku_id ORDER BY ds
                          ROWS BETWEEN {ma_short} PRECEDING AND 1 PRECEDING) AS units_ma_7,
         AVG(units) OVER (PARTITION BY store_id, sku_id ORDER BY ds
                          ROWS BETWEEN {ma_long} PRECEDING AND 1 PRECEDING) AS units_ma_28,
         CAST(dayofweek(ds) + 1 AS INTEGER) AS dow,
         {week_expr} AS week_of_year,
         CAST(month(ds) AS INTEGER) AS month_of_year,
         CAST(CASE WHEN dayofweek(ds) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM fbase WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY ds)
),
feats AS (SELECT * FROM fall WHERE units_lag_28 IS NOT NULL)"""


_FEATURES = _features()

SALES_SCAN = "WITH " + _SALES + " SELECT * FROM sales"

LOOKBACK_FILTER = """
SELECT * FROM pos_daily
WHERE CAST(sale_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
"""

DAILY_ROLLUP = "WITH " + _DAILY + " SELECT * FROM daily"

DAILY_TOTALS = "WITH " + _SALES + " SELECT ds, SUM(units_sold) AS units FROM sales GROUP BY ds"

EDA_DAILY_TOTALS = "WITH " + _SALES + """,
recent AS (
  SELECT store_id, sku_id, ds, SUM(units_sold) AS units
  FROM sales WHERE ds BETWEEN DATE '2025-07-04' AND DATE '2025-12-31'
  GROUP BY store_id, sku_id, ds
)
SELECT ds, SUM(units) AS units, CAST(COUNT(*) AS BIGINT) AS n_series FROM recent GROUP BY ds
"""

SERIES_SORT = "WITH " + _DAILY + " SELECT * FROM daily ORDER BY store_id, sku_id, ds"

LAG_FEATURES = "WITH " + _DAILY + """
SELECT store_id, sku_id, ds, units,
       LAG(units, 1) OVER w AS units_lag_1, LAG(units, 7) OVER w AS units_lag_7,
       LAG(units, 14) OVER w AS units_lag_14, LAG(units, 28) OVER w AS units_lag_28
FROM daily WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY ds)
"""


def _trailing(short: int, long: int) -> str:
    return "WITH " + _DAILY + f"""
SELECT store_id, sku_id, ds, units,
       AVG(units) OVER (PARTITION BY store_id, sku_id ORDER BY ds
                        ROWS BETWEEN {short} PRECEDING AND 1 PRECEDING) AS units_ma_7,
       AVG(units) OVER (PARTITION BY store_id, sku_id ORDER BY ds
                        ROWS BETWEEN {long} PRECEDING AND 1 PRECEDING) AS units_ma_28
FROM daily
"""


ROLLING_MEAN = _trailing(7, 28)
ROLLING_MEAN_SQL = _trailing(6, 27)

WARMUP_FILTER = "WITH " + _DAILY + """
SELECT * FROM (
  SELECT store_id, sku_id, ds, units,
         LAG(units, 28) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS units_lag_28
  FROM daily) t
WHERE units_lag_28 IS NOT NULL
"""

CALENDAR_FEATURES = "WITH " + _SALES + """
SELECT ds, CAST(dayofweek(ds) + 1 AS INTEGER) AS dow, CAST(weekofyear(ds) AS INTEGER) AS week_of_year,
       CAST(month(ds) AS INTEGER) AS month_of_year,
       CAST(CASE WHEN dayofweek(ds) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (SELECT DISTINCT ds FROM sales) d
"""

WEEK_SUNDAY = "WITH " + _SALES + """
SELECT ds, CAST((dayofyear(ds) + 7 - (dayofweek(ds) + 1)) // 7 AS INTEGER) AS week_sunday
FROM (SELECT DISTINCT ds FROM sales) d
"""

FORWARD_LABEL = "WITH " + _DAILY + """
SELECT store_id, sku_id, ds,
       SUM(units) OVER f AS y_units_h7,
       COUNT(*) OVER f = 7 AS label_complete
FROM daily
WINDOW f AS (PARTITION BY store_id, sku_id ORDER BY ds ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
"""

PLACEHOLDER_LABEL = "WITH " + _DAILY + """,
nxt AS (
  SELECT store_id, sku_id, ds, LEAD(units) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS next_units
  FROM daily
)
SELECT store_id, sku_id, ds,
       CASE WHEN COUNT(next_units) OVER p = 7 THEN SUM(next_units) OVER p END AS y_units_h7
FROM nxt
WINDOW p AS (PARTITION BY store_id, sku_id ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

TIME_SPLIT = "WITH " + _DAILY + """,
cut AS (SELECT CAST(MAX(ds) - INTERVAL 28 DAY AS DATE) AS cutoff FROM daily)
SELECT store_id, sku_id, ds,
       CASE WHEN ds <= cutoff THEN 'train' ELSE 'holdout' END AS split, cutoff
FROM daily, cut
"""

FEATURE_TABLE = "WITH " + _FEATURES + " SELECT * FROM feats"

FEATURE_TABLE_SQL = "WITH " + _features(6, 27, "sunday") + " SELECT * FROM feats"

SQL_MATERIALIZE = FEATURE_TABLE_SQL

FEATURE_PROJECTION = "WITH " + _FEATURES + """
SELECT store_id, sku_id, ds, units_lag_1, units_lag_7, units_lag_14, units_lag_28, units_ma_7,
       units_ma_28, avg_price, promo_touches, dow, week_of_year, month_of_year, is_weekend
FROM feats
"""

PARQUET_EXPORT = "WITH " + _FEATURES + " SELECT CAST(COUNT(*) AS BIGINT) AS rows_written FROM feats"

_LABELS = _FEATURES + """,
labels AS (
  SELECT *,
         SUM(units) OVER f AS y_partial,
         COUNT(*) OVER f AS n_follow
  FROM feats
  WINDOW f AS (PARTITION BY store_id, sku_id ORDER BY ds ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
)"""

LABEL_TABLE = "WITH " + _LABELS + " SELECT store_id, sku_id, ds, y_partial AS y_units_h7 FROM labels"

DROP_UNLABELLED = "WITH " + _LABELS + """
SELECT store_id, sku_id, ds, y_partial AS y_units_h7 FROM labels
WHERE y_partial IS NOT NULL AND NOT isnan(y_partial)
"""

_TRAINING = _LABELS + """,
clean AS (
  SELECT store_id, sku_id, ds, units, avg_price, promo_touches, units_lag_1, units_lag_7, units_lag_14,
         units_lag_28, units_ma_7, units_ma_28, dow, week_of_year, month_of_year, is_weekend,
         y_partial AS y_units_h7
  FROM labels WHERE n_follow = 7 AND y_partial IS NOT NULL AND NOT isnan(y_partial)
),
tcut AS (SELECT CAST(MAX(ds) - INTERVAL 28 DAY AS DATE) AS cutoff FROM clean),
training AS (
  SELECT clean.*, CASE WHEN ds <= cutoff THEN 'train' ELSE 'holdout' END AS split
  FROM clean, tcut
)"""

TRAINING_FRAME = "WITH " + _TRAINING + " SELECT * FROM training"

VALIDATE_FRAME = "WITH " + _TRAINING + """
SELECT CAST([] AS VARCHAR[]) AS missing_columns,
       CAST(COUNT(*) FILTER (WHERE y_units_h7 IS NULL OR isnan(y_units_h7)) AS BIGINT) AS bad_targets,
       COUNT(*) FILTER (WHERE y_units_h7 IS NULL OR isnan(y_units_h7)) = 0 AS valid
FROM training
"""

PANEL_COUNTS = "WITH " + _TRAINING + """
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM feats) AS feature_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT store_id, sku_id FROM feats) s) AS series,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM training WHERE split = 'train') AS train_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM training WHERE split = 'holdout') AS holdout_rows
"""

MIN_HISTORY_FILTER = "WITH " + _FEATURES + """
SELECT store_id, sku_id, ds, units, n_rows FROM (
  SELECT store_id, sku_id, ds, units,
         CAST(COUNT(*) OVER (PARTITION BY store_id, sku_id) AS BIGINT) AS n_rows
  FROM feats) t
WHERE n_rows >= 180
"""

FUTURE_DATES = "WITH " + _FEATURES + """
SELECT l.store_id, l.sku_id, CAST(s.step AS INTEGER) AS step, CAST(l.last_ds + CAST(s.step AS INTEGER) AS DATE) AS ds
FROM (SELECT store_id, sku_id, MAX(ds) AS last_ds FROM feats GROUP BY store_id, sku_id) l,
     (SELECT range AS step FROM range(1, 8)) s
"""

# ---------------------------------------------------------------- forecasts

_PAIRS = _DAILY + """,
fc AS (
  SELECT run_id, model, store_id, sku_id, ds,
         CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat,
         CASE WHEN isnan(yhat_lower) THEN NULL ELSE yhat_lower END AS yhat_lower,
         CASE WHEN isnan(yhat_upper) THEN NULL ELSE yhat_upper END AS yhat_upper
  FROM forecasts
),
usable AS (SELECT DISTINCT run_id, model, store_id, sku_id, ds, yhat FROM fc WHERE yhat IS NOT NULL),
pairs AS (
  SELECT u.run_id, u.model, u.store_id, u.sku_id, u.ds, d.units AS y, u.yhat
  FROM usable u JOIN daily d ON u.store_id = d.store_id AND u.sku_id = d.sku_id AND u.ds = d.ds
  WHERE d.units IS NOT NULL
)"""


def _metrics(group: str, count_name: str = "n_pairs", where: str = "") -> str:
    return "WITH " + _PAIRS + f"""
SELECT {group},
       AVG(ABS(yhat - y)) AS mae,
       SQRT(AVG((yhat - y) * (yhat - y))) AS rmse,
       SUM(ABS(yhat - y)) / NULLIF(SUM(ABS(y)), 0) AS wmape,
       AVG(ABS(yhat - y) / GREATEST(ABS(y), 1.0)) AS mape,
       SUM(yhat - y) / NULLIF(SUM(ABS(y)), 0) AS bias,
       CAST(COUNT(*) AS BIGINT) AS {count_name}
FROM pairs {where} GROUP BY {group}
"""


FORECAST_SCAN = "WITH " + _PAIRS + " SELECT * FROM fc"

FORECAST_ACTUALS_JOIN = "WITH " + _PAIRS + " SELECT * FROM pairs"

METRICS_REPORT = _metrics("run_id, model")

METRIC_MAE = f"SELECT run_id, model, mae FROM ({METRICS_REPORT}) m"
METRIC_RMSE = f"SELECT run_id, model, rmse FROM ({METRICS_REPORT}) m"
METRIC_WMAPE = f"SELECT run_id, model, wmape FROM ({METRICS_REPORT}) m"
METRIC_MAPE = f"SELECT run_id, model, mape FROM ({METRICS_REPORT}) m"
METRIC_BIAS = f"SELECT run_id, model, bias FROM ({METRICS_REPORT}) m"

METRICS_BY_SERIES = _metrics("run_id, model, store_id, sku_id")

MODEL_COMPARISON = _metrics(
    "model", "holdout_rows",
    "WHERE ds > (SELECT MAX(ds) FROM daily) - INTERVAL 28 DAY AND ds <= (SELECT MAX(ds) FROM daily)",
)

QUALITY_GATE = f"""
SELECT run_id, model, wmape, COALESCE(wmape <= 0.35, FALSE) AS passed FROM ({METRICS_REPORT}) m
"""

FORECAST_COVERAGE = "WITH " + _PAIRS + """,
dfc AS (SELECT DISTINCT run_id, model, store_id, sku_id, ds, yhat FROM fc),
marked AS (
  SELECT dfc.*, d.units IS NOT NULL AS sold
  FROM dfc LEFT JOIN daily d ON dfc.store_id = d.store_id AND dfc.sku_id = d.sku_id AND dfc.ds = d.ds
)
SELECT run_id, model,
       CAST(COUNT(*) AS BIGINT) AS n_forecast,
       CAST(COUNT(*) FILTER (WHERE yhat IS NULL) AS BIGINT) AS n_missing_yhat,
       CAST(COUNT(*) FILTER (WHERE yhat IS NOT NULL AND sold) AS BIGINT) AS n_matched,
       CAST(COUNT(*) FILTER (WHERE yhat IS NOT NULL AND NOT sold) AS BIGINT) AS n_unmatched
FROM marked GROUP BY run_id, model
"""

# Brute force: list the 7 following rows of every daily row and require a
# forecast of the run on each of them.
BASELINE_LABEL_WINDOW = "WITH " + _PAIRS + """,
bfc AS (SELECT run_id, store_id, sku_id, ds, yhat FROM usable WHERE model = 'seasonal_baseline'),
leads AS (
  SELECT store_id, sku_id, ds,
         [LEAD(ds, 1) OVER w, LEAD(ds, 2) OVER w, LEAD(ds, 3) OVER w, LEAD(ds, 4) OVER w,
          LEAD(ds, 5) OVER w, LEAD(ds, 6) OVER w, LEAD(ds, 7) OVER w] AS next_ds,
         [LEAD(units, 1) OVER w, LEAD(units, 2) OVER w, LEAD(units, 3) OVER w, LEAD(units, 4) OVER w,
          LEAD(units, 5) OVER w, LEAD(units, 6) OVER w, LEAD(units, 7) OVER w] AS next_units,
         LEAD(ds, 7) OVER w AS ds_7
  FROM daily WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY ds)
),
follow AS (
  SELECT store_id, sku_id, ds, UNNEST(next_ds) AS ds_k, UNNEST(next_units) AS units_k
  FROM leads WHERE ds_7 IS NOT NULL
)
SELECT b.run_id, f.store_id, f.sku_id, f.ds, SUM(f.units_k) AS y_units_h7, SUM(b.yhat) AS yhat_h7
FROM follow f JOIN bfc b ON b.store_id = f.store_id AND b.sku_id = f.sku_id AND b.ds = f.ds_k
GROUP BY b.run_id, f.store_id, f.sku_id, f.ds
HAVING COUNT(*) = 7 AND COUNT(f.units_k) = 7
"""

# ---------------------------------------------------------------- registry and configs

LATEST_MODEL = """
SELECT DISTINCT ON (display_name) display_name, version, version_id, artifact_uri, created_at, wmape
FROM model_versions ORDER BY display_name, version DESC, version_id DESC
"""

SERVING_MODEL = """
SELECT DISTINCT ON (display_name) display_name, version, artifact_uri,
       CASE WHEN is_default THEN 'default' ELSE 'latest' END AS chosen_by
FROM model_versions ORDER BY display_name, is_default DESC, version DESC, version_id DESC
"""


def _config_value(key: str, default: str, kind: str) -> str:
    return (
        f"CASE WHEN ok THEN CAST(CASE WHEN json_type(pj, '$.{key}') IS NOT NULL "
        f"THEN CAST(json_extract(pj, '$.{key}') AS DOUBLE) ELSE {default} END AS {kind}) END AS {key}"
    )


_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_CONFIG_KEYS = (
    ("n_estimators", "600", "INTEGER"),
    ("max_depth", "8", "INTEGER"),
    ("learning_rate", "0.04", "DOUBLE"),
    ("subsample", "0.8", "DOUBLE"),
    ("colsample_bytree", "0.8", "DOUBLE"),
)

RUN_CONFIG_RESOLVE = (
    "WITH parsed AS (SELECT *, CASE WHEN json_valid(params) THEN params END AS pj FROM run_configs), "
    "checked AS (SELECT *, params IS NULL OR (pj IS NOT NULL AND json_type(pj) = 'OBJECT' AND "
    + " AND ".join(
        f"COALESCE(json_type(pj, '$.{k}') IN {_NUMERIC}, json_type(pj, '$.{k}') IS NULL)"
        for k, _, _ in _CONFIG_KEYS
    )
    + ") AS ok FROM parsed) SELECT config_id, display_name, "
    "CAST(COALESCE(horizon_days, 7) AS INTEGER) AS horizon_days, "
    "CAST(COALESCE(holdout_days, 28) AS INTEGER) AS holdout_days, "
    "CAST(COALESCE(wmape_threshold, 0.35) AS DOUBLE) AS wmape_threshold, "
    + ", ".join(_config_value(k, d, t) for k, d, t in _CONFIG_KEYS)
    + ", CASE WHEN ok THEN 'ok' ELSE 'invalid_params' END AS status FROM checked"
)

# ---------------------------------------------------------------- calendar

# US federal holidays, first sale year to the year after the last, written
# with weekday arithmetic (DuckDB: Sunday = 0, Monday = 1, Thursday = 4).
HOLIDAY_FEATURES = """
WITH years AS (
  SELECT CAST(range AS INTEGER) AS y
  FROM range((SELECT MIN(year(sale_date)) FROM pos_daily), (SELECT MAX(year(sale_date)) FROM pos_daily) + 2)
),
fixed AS (
  SELECT make_date(y, m, d) AS ds, name
  FROM years, (VALUES ('new_year', 1, 1), ('juneteenth', 6, 19), ('independence_day', 7, 4),
                      ('veterans_day', 11, 11), ('christmas', 12, 25)) t(name, m, d)
),
nth AS (
  SELECT CAST(make_date(y, m, 1) + CAST(((wd - dayofweek(make_date(y, m, 1)) + 7) % 7) + 7 * (n - 1) AS INTEGER) AS DATE)
           AS ds, name
  FROM years, (VALUES ('mlk_day', 1, 1, 3), ('presidents_day', 2, 1, 3), ('labor_day', 9, 1, 1),
                      ('columbus_day', 10, 1, 2), ('thanksgiving', 11, 4, 4)) t(name, m, wd, n)
),
last_monday AS (
  SELECT CAST(make_date(y, 5, 31) - CAST((dayofweek(make_date(y, 5, 31)) - 1 + 7) % 7 AS INTEGER) AS DATE) AS ds,
         'memorial_day' AS name
  FROM years
),
observed AS (
  SELECT CAST(CASE WHEN dayofweek(ds) = 6 THEN ds - 1 ELSE ds + 1 END AS DATE) AS ds, name || '_observed' AS name
  FROM fixed WHERE dayofweek(ds) IN (0, 6)
)
SELECT ds, name AS holiday FROM fixed
UNION ALL SELECT ds, name FROM nth
UNION ALL SELECT ds, name FROM last_monday
UNION ALL SELECT ds, name FROM observed
"""
