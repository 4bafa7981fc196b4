WITH s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
)
, b AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, price, stoch_k, macd_black, macd_red, nvi_black, nvi_red, trade_date
    FROM signal_batches WHERE batch_id = (SELECT max(batch_id) FROM signal_batches)
),
bn AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date,
           TIMESTAMPTZ '2026-12-01 00:00:00+00' AS updated_at
    FROM b
)
SELECT * FROM s WHERE (ticker, trade_date) NOT IN (SELECT (ticker, trade_date) FROM bn)
UNION ALL
SELECT * FROM bn
