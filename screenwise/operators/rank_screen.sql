WITH s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
),
snap AS (SELECT * FROM s WHERE trade_date = (SELECT max(trade_date) FROM s)),
top_buy AS (
    SELECT ticker, price, stoch_k, macd_black, macd_red, nvi_black, nvi_red, trade_date, updated_at, CAST(row_number() OVER (ORDER BY stoch_k, ticker) AS INTEGER) AS rank
    FROM snap WHERE coalesce((stoch_k < 40 AND macd_black > macd_red AND nvi_black > nvi_red), false) ORDER BY stoch_k, ticker LIMIT 10
),
top_sell AS (
    SELECT ticker, price, stoch_k, macd_black, macd_red, nvi_black, nvi_red, trade_date, updated_at, CAST(row_number() OVER (ORDER BY stoch_k DESC, ticker) AS INTEGER) AS rank
    FROM snap WHERE coalesce((stoch_k > 75 AND macd_black < macd_red AND nvi_black < nvi_red), false) ORDER BY stoch_k DESC, ticker LIMIT 10
)
SELECT 'BUY' AS side, rank, ticker FROM top_buy
UNION ALL
SELECT 'SELL' AS side, rank, ticker FROM top_sell
