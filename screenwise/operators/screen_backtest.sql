WITH resolved AS (
    SELECT symbol, "interval", bar_ts, open, high, low, close, adj_close, volume, fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, "interval", bar_ts ORDER BY fetched_at DESC) AS rn
        FROM price_bars
    )
    WHERE rn = 1
),
daily AS (
    SELECT symbol, (DATE '1970-01-01' + CAST(floor((epoch_us(bar_ts) + 19800000000) / 86400000000.0) AS INTEGER)) AS trade_date, bar_ts, open, high, low, close, adj_close, volume
    FROM resolved
    WHERE "interval" = '1d'
),
daily_as_of AS (SELECT max(trade_date) AS as_of FROM daily),
daily_win AS (
    SELECT d.* FROM daily d, daily_as_of a
    WHERE d.trade_date > a.as_of - INTERVAL 36 MONTH AND d.trade_date <= a.as_of
),
intra AS (
    SELECT symbol, bar_ts, open, high, low, close, adj_close, volume FROM resolved WHERE "interval" = '15m'
),
intra_as_of AS (SELECT max(bar_ts) AS as_of FROM intra),
intra_win AS (
    SELECT i.* FROM intra i, intra_as_of a
    WHERE make_timestamp(epoch_us(i.bar_ts)) > make_timestamp(epoch_us(a.as_of)) - INTERVAL 1 MONTH AND i.bar_ts <= a.as_of
),
clean AS (
    SELECT symbol, '1d' AS "interval", bar_ts, open, high, low, close, adj_close, volume FROM daily_win
    WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close) AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL
    UNION ALL
    SELECT symbol, '15m' AS "interval", bar_ts, open, high, low, close, adj_close, volume FROM intra_win
    WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close) AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL
),
closes AS (
    SELECT symbol, (DATE '1970-01-01' + CAST(floor((epoch_us(bar_ts) + 19800000000) / 86400000000.0) AS INTEGER)) AS day, arg_max(adj_close, bar_ts) AS close
    FROM clean WHERE "interval" = '1d' GROUP BY ALL
),
good AS (SELECT * FROM closes WHERE close > 0 AND NOT isinf(close)),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS no FROM (SELECT DISTINCT day FROM closes)),
s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
),
picks AS (SELECT ticker, trade_date, CASE WHEN coalesce((stoch_k < 40 AND macd_black > macd_red AND nvi_black > nvi_red), false) THEN 'BUY' WHEN coalesce((stoch_k > 75 AND macd_black < macd_red AND nvi_black < nvi_red), false) THEN 'SELL' END AS side, stoch_k FROM s)
SELECT p.ticker, p.trade_date, p.side, p.stoch_k,
       c1.close / c0.close - 1 AS return_1, c5.close / c0.close - 1 AS return_5, c20.close / c0.close - 1 AS return_20
FROM picks p
LEFT JOIN days d0 ON d0.day = p.trade_date
LEFT JOIN days d1 ON d1.no = d0.no + 1
LEFT JOIN days d5 ON d5.no = d0.no + 5
LEFT JOIN days d20 ON d20.no = d0.no + 20
LEFT JOIN good c0 ON c0.symbol = p.ticker AND c0.day = d0.day
LEFT JOIN good c1 ON c1.symbol = p.ticker AND c1.day = d1.day
LEFT JOIN good c5 ON c5.symbol = p.ticker AND c5.day = d5.day
LEFT JOIN good c20 ON c20.symbol = p.ticker AND c20.day = d20.day
WHERE p.side IS NOT NULL
