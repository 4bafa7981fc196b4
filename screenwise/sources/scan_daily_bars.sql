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
)
SELECT * FROM daily_win
