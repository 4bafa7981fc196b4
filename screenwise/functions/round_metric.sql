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
)
SELECT symbol, "interval", bar_ts, x,
       CASE WHEN isnan(x) THEN NULL ELSE round_even(x * 100, 0) / 100 + 0.0 END AS rounded
FROM (SELECT symbol, "interval", bar_ts, (adj_close - open) / 8 AS x FROM clean)
