WITH s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
)
SELECT ticker, trade_date, CASE WHEN coalesce((stoch_k < 40 AND macd_black > macd_red AND nvi_black > nvi_red), false) THEN 'BUY' WHEN coalesce((stoch_k > 75 AND macd_black < macd_red AND nvi_black < nvi_red), false) THEN 'SELL' END AS side, CASE WHEN coalesce((stoch_k < 40 AND macd_black > macd_red AND nvi_black > nvi_red), false) THEN 'REBOUND' WHEN coalesce((stoch_k > 75 AND macd_black < macd_red AND nvi_black < nvi_red), false) THEN 'COLLAPSE' END AS verdict FROM s
