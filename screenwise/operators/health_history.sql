WITH s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
)
SELECT trade_date,
       CASE WHEN count(*) FILTER (WHERE ticker = 'RELIANCE.NS') = 0 THEN true
            ELSE coalesce(max(nvi_black > nvi_red) FILTER (WHERE ticker = 'RELIANCE.NS'), false) END AS is_bullish,
       CASE WHEN count(*) FILTER (WHERE ticker = 'RELIANCE.NS') = 0 THEN NULL
            WHEN coalesce(max(nvi_black > nvi_red) FILTER (WHERE ticker = 'RELIANCE.NS'), false) THEN 'STABLE'
            ELSE 'WEAK' END AS status
FROM s GROUP BY trade_date
