WITH resolved AS (
    SELECT symbol, "interval", bar_ts, open, high, low, close, adj_close, volume, fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, "interval", bar_ts ORDER BY fetched_at DESC) AS rn
        FROM price_bars
    )
    WHERE rn = 1
),
intra AS (
    SELECT symbol, bar_ts, open, high, low, close, adj_close, volume FROM resolved WHERE "interval" = '15m'
),
intra_as_of AS (SELECT max(bar_ts) AS as_of FROM intra),
intra_win AS (
    SELECT i.* FROM intra i, intra_as_of a
    WHERE make_timestamp(epoch_us(i.bar_ts)) > make_timestamp(epoch_us(a.as_of)) - INTERVAL 1 MONTH AND i.bar_ts <= a.as_of
)
SELECT * FROM intra_win
