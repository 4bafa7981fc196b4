WITH s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
),
industries AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) || '.NS' AS ticker, industry FROM instruments WHERE industry IS NOT NULL AND length(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) > 0)
SELECT trade_date, industry, count(*) AS tickers,
       count(*) FILTER (WHERE CASE WHEN coalesce((stoch_k < 40 AND macd_black > macd_red AND nvi_black > nvi_red), false) THEN 'BUY' WHEN coalesce((stoch_k > 75 AND macd_black < macd_red AND nvi_black < nvi_red), false) THEN 'SELL' END = 'BUY') AS buys,
       count(*) FILTER (WHERE CASE WHEN coalesce((stoch_k < 40 AND macd_black > macd_red AND nvi_black > nvi_red), false) THEN 'BUY' WHEN coalesce((stoch_k > 75 AND macd_black < macd_red AND nvi_black < nvi_red), false) THEN 'SELL' END = 'SELL') AS sells,
       count(*) FILTER (WHERE nvi_black > nvi_red) AS healthy,
       count(*) FILTER (WHERE nvi_black > nvi_red) / count(*) AS healthy_share
FROM s LEFT JOIN industries USING (ticker) GROUP BY trade_date, industry
