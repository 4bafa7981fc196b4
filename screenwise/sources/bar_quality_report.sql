WITH resolved AS (
    SELECT * EXCLUDE rn FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, "interval", bar_ts ORDER BY fetched_at DESC) AS rn
        FROM price_bars
    ) WHERE rn = 1
),
daily_as_of AS (
    SELECT max(DATE '1970-01-01' + CAST(floor((epoch_us(bar_ts) + 19800000000) / 86400000000.0) AS INTEGER)) AS d
    FROM price_bars WHERE "interval" = '1d'
),
intra_as_of AS (SELECT max(bar_ts) AS t FROM price_bars WHERE "interval" = '15m'),
raw_stats AS (
    SELECT symbol, "interval", count(*) AS raw_rows, count(DISTINCT bar_ts) AS distinct_bars
    FROM price_bars GROUP BY ALL
),
distinct_rows AS (
    SELECT symbol, "interval", count(*) AS n FROM (SELECT DISTINCT * FROM price_bars) GROUP BY ALL
),
revised AS (
    SELECT symbol, "interval", count(*) FILTER (WHERE combos > 1) AS revised_bars FROM (
        SELECT symbol, "interval", bar_ts, count(*) AS combos FROM (
            SELECT DISTINCT symbol, "interval", bar_ts, open, high, low, close, adj_close, volume FROM price_bars
        ) GROUP BY ALL
    ) GROUP BY ALL
),
flags AS (
    SELECT r.symbol, r."interval", r.bar_ts,
           NOT (open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
                AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
                AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL) AS incomplete,
           adj_close AS adj,
           CASE WHEN r."interval" = '1d' THEN
                    (DATE '1970-01-01' + CAST(floor((epoch_us(r.bar_ts) + 19800000000) / 86400000000.0) AS INTEGER))
                        > (SELECT d FROM daily_as_of) - INTERVAL 36 MONTH
                    AND (DATE '1970-01-01' + CAST(floor((epoch_us(r.bar_ts) + 19800000000) / 86400000000.0) AS INTEGER))
                        <= (SELECT d FROM daily_as_of)
                WHEN r."interval" = '15m' THEN
                    make_timestamp(epoch_us(r.bar_ts)) > make_timestamp(epoch_us((SELECT t FROM intra_as_of))) - INTERVAL 1 MONTH
                    AND r.bar_ts <= (SELECT t FROM intra_as_of)
                ELSE false END AS in_window
    FROM resolved r
),
resolved_stats AS (
    SELECT symbol, "interval",
           count(*) FILTER (WHERE incomplete) AS incomplete_bars,
           count(*) FILTER (WHERE NOT incomplete AND adj <= 0) AS zero_close_bars,
           count(*) FILTER (WHERE NOT in_window) AS out_of_window_bars,
           min(bar_ts) AS first_bar_ts, max(bar_ts) AS last_bar_ts
    FROM flags GROUP BY ALL
)
SELECT symbol, "interval", raw_rows, distinct_bars, raw_rows - d.n AS repeated_rows, revised_bars,
       incomplete_bars, zero_close_bars, out_of_window_bars, first_bar_ts, last_bar_ts
FROM raw_stats
JOIN distinct_rows d USING (symbol, "interval")
JOIN revised USING (symbol, "interval")
JOIN resolved_stats USING (symbol, "interval")
