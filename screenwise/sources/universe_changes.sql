WITH dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM listing_snapshots)
),
listed AS (SELECT DISTINCT snapshot_date, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) || '.NS' AS ticker FROM listing_snapshots WHERE length(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) > 0),
spans AS (
    SELECT symbol AS ticker, min((DATE '1970-01-01' + CAST(floor((epoch_us(bar_ts) + 19800000000) / 86400000000.0) AS INTEGER))) AS series_start, max((DATE '1970-01-01' + CAST(floor((epoch_us(bar_ts) + 19800000000) / 86400000000.0) AS INTEGER))) AS series_stop
    FROM price_bars WHERE "interval" = '1d' GROUP BY symbol
),
changes AS (
    SELECT d.snapshot_date, l.ticker, d.previous_date, 'entered' AS change
    FROM dates d JOIN listed l USING (snapshot_date)
    WHERE d.previous_date IS NOT NULL AND (d.previous_date, l.ticker) NOT IN (SELECT (snapshot_date, ticker) FROM listed)
    UNION ALL
    SELECT d.snapshot_date, l.ticker, d.previous_date, 'left'
    FROM dates d JOIN listed l ON l.snapshot_date = d.previous_date
    WHERE (d.snapshot_date, l.ticker) NOT IN (SELECT (snapshot_date, ticker) FROM listed)
)
SELECT snapshot_date, ticker, previous_date, change, series_start, series_stop FROM changes LEFT JOIN spans USING (ticker)
