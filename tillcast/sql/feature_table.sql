-- Daily feature table, SQL form of the feature build.
-- Parameters: :source (table or view of till lines), :as_of (DATE), :lookback_days.
-- Differences from the DataFrame build: units_ma_7 and units_ma_28 average the
-- previous 6 and 27 rows, and week_of_year is the Sunday-start week (0-53).
WITH base AS (
  SELECT
    store_id,
    sku_id,
    CAST(sale_date AS DATE) AS ds,
    SUM(nanvl(units_sold, CAST(NULL AS DOUBLE))) AS units,
    AVG(nanvl(unit_price, CAST(NULL AS DOUBLE))) AS avg_price,
    CAST(SUM(promo_flag) AS BIGINT) AS promo_touches
  FROM IDENTIFIER(:source)
  WHERE sale_date >= CAST(DATE_SUB(:as_of, :lookback_days) AS TIMESTAMP_NTZ)
    AND sale_date < CAST(DATE_ADD(:as_of, 1) AS TIMESTAMP_NTZ)
  GROUP BY store_id, sku_id, CAST(sale_date AS DATE)
),
lagged AS (
  SELECT
    store_id,
    sku_id,
    ds,
    units,
    avg_price,
    promo_touches,
    LAG(units, 1) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS units_lag_1,
    LAG(units, 7) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS units_lag_7,
    LAG(units, 14) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS units_lag_14,
    LAG(units, 28) OVER (PARTITION BY store_id, sku_id ORDER BY ds) AS units_lag_28,
    AVG(units) OVER (PARTITION BY store_id, sku_id ORDER BY ds
                     ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS units_ma_7,
    AVG(units) OVER (PARTITION BY store_id, sku_id ORDER BY ds
                     ROWS BETWEEN 27 PRECEDING AND 1 PRECEDING) AS units_ma_28
  FROM base
)
SELECT
  store_id,
  sku_id,
  ds,
  units,
  avg_price,
  promo_touches,
  units_lag_1,
  units_lag_7,
  units_lag_14,
  units_lag_28,
  units_ma_7,
  units_ma_28,
  CAST(DAYOFWEEK(ds) AS INT) AS dow,
  CAST((DAYOFYEAR(ds) + 7 - DAYOFWEEK(ds)) DIV 7 AS INT) AS week_of_year,
  CAST(MONTH(ds) AS INT) AS month_of_year,
  CAST(CASE WHEN DAYOFWEEK(ds) IN (1, 7) THEN 1 ELSE 0 END AS INT) AS is_weekend
FROM lagged
WHERE units_lag_28 IS NOT NULL
