WITH resolved AS (
    SELECT symbol, "interval", bar_ts, open, high, low, close, adj_close, volume, fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, "interval", bar_ts ORDER BY fetched_at DESC) AS rn
        FROM price_bars
    )
    WHERE rn = 1
)
SELECT * FROM resolved
