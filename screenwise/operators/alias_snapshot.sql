WITH s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
),
snap AS (SELECT * FROM s WHERE trade_date = (SELECT max(trade_date) FROM s))
SELECT ticker AS "Ticker", price AS "1D_Price", stoch_k AS "1D_Stoch_K_Black",
       macd_black AS "15m_MACD_Black", macd_red AS "15m_MACD_Red", nvi_black AS "1D_NVI_Black",
       nvi_red AS "1D_NVI_Red", trade_date AS "Date"
FROM snap
