WITH s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
)
, h AS (SELECT ticker, trade_date, CASE WHEN coalesce((stoch_k < 40 AND macd_black > macd_red AND nvi_black > nvi_red), false) THEN 'BUY' WHEN coalesce((stoch_k > 75 AND macd_black < macd_red AND nvi_black < nvi_red), false) THEN 'SELL' END AS side FROM s),
dates AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS date_rank FROM (SELECT DISTINCT trade_date FROM s)),
cur AS (SELECT ticker, side FROM h WHERE trade_date = (SELECT max(trade_date) FROM s) AND side IS NOT NULL),
breaks AS (
    SELECT c.ticker, max(d.date_rank) AS last_break
    FROM cur c CROSS JOIN dates d
    LEFT JOIN h ON h.ticker = c.ticker AND h.trade_date = d.trade_date
    WHERE h.side IS DISTINCT FROM c.side
    GROUP BY c.ticker
)
SELECT c.ticker, c.side,
       CAST((SELECT max(date_rank) FROM dates) - coalesce(b.last_break, 0) AS BIGINT) AS streak_days,
       (SELECT trade_date FROM dates WHERE date_rank = coalesce(b.last_break, 0) + 1) AS streak_start
FROM cur c LEFT JOIN breaks b USING (ticker)
