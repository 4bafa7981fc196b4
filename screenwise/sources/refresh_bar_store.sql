WITH placed AS (
    SELECT *, unnest(range(1, len(tickers) + 1)) AS place FROM bar_downloads
), downloaded AS (
    SELECT tickers[place] AS symbol, "interval", bar_ts, open[place] AS open, high[place] AS high, low[place] AS low,
        close[place] AS close, adj_close[place] AS adj_close, volume[place] AS volume, fetched_at, download_id
    FROM placed
    WHERE tickers[place] IS NOT NULL AND list_position(tickers, tickers[place]) = place
), delivered AS (
    SELECT * FROM downloaded
    WHERE NOT ((open IS NULL OR isnan(open)) AND (high IS NULL OR isnan(high)) AND (low IS NULL OR isnan(low))
        AND (close IS NULL OR isnan(close)) AND (adj_close IS NULL OR isnan(adj_close)) AND volume IS NULL)
    UNION ALL BY NAME
    SELECT * FROM price_bars
)
SELECT symbol, "interval", bar_ts, open, high, low, close, adj_close, volume, fetched_at
FROM delivered
QUALIFY row_number() OVER (
    PARTITION BY symbol, "interval", bar_ts ORDER BY fetched_at DESC, download_id DESC NULLS FIRST
) = 1
