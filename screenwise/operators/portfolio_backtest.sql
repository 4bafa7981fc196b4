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
s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
),
sided AS (SELECT ticker, trade_date, stoch_k, CASE WHEN coalesce((stoch_k < 40 AND macd_black > macd_red AND nvi_black > nvi_red), false) THEN 'BUY' WHEN coalesce((stoch_k > 75 AND macd_black < macd_red AND nvi_black < nvi_red), false) THEN 'SELL' END AS side FROM s),
chosen AS (
    SELECT side AS portfolio, ticker, trade_date FROM sided WHERE side IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_date, side ORDER BY CASE side WHEN 'BUY' THEN stoch_k ELSE -stoch_k END, ticker) <= 10
    UNION ALL
    SELECT 'ALL', ticker, trade_date FROM sided
),
dates AS (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS before FROM (SELECT DISTINCT trade_date FROM s)),
grid AS (SELECT * FROM dates, (VALUES ('BUY'), ('SELL'), ('ALL')) p(portfolio)),
periods AS (
    SELECT g.portfolio, g.trade_date,
        (SELECT count(*) FROM chosen c WHERE c.portfolio = g.portfolio AND c.trade_date = g.trade_date) AS chosen,
        (SELECT count(*) FROM chosen c WHERE c.portfolio = g.portfolio AND c.trade_date = g.trade_date AND NOT EXISTS (
            SELECT 1 FROM chosen o WHERE o.portfolio = c.portfolio AND o.ticker = c.ticker AND o.trade_date = g.before)) AS added,
        coalesce((SELECT avg(b.close / a.close - 1) FROM chosen c JOIN good a ON a.symbol = c.ticker AND a.day = g.before
            JOIN good b ON b.symbol = c.ticker AND b.day = g.trade_date
            WHERE c.portfolio = g.portfolio AND c.trade_date = g.before), 0) AS period_return
    FROM grid g
),
curve AS (SELECT *, 100 * product(1 + period_return) OVER (PARTITION BY portfolio ORDER BY trade_date) AS equity FROM periods)
SELECT portfolio, trade_date, chosen, added, period_return, equity,
    equity / max(equity) OVER (PARTITION BY portfolio ORDER BY trade_date) - 1 AS drawdown
FROM curve
