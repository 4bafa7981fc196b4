WITH q AS (
    SELECT DISTINCT ON (quote_id) * FROM index_quotes
),
closes AS (
    SELECT symbol,
           DATE '1970-01-01' + CAST(floor(epoch_us(quote_ts) / 86400000000.0) AS INTEGER) AS quote_date,
           arg_max(price, (quote_ts, quote_id)) AS close,
           count(*) AS quotes
    FROM q WHERE price > 0 AND NOT isnan(price)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT symbol, quote_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY quote_date) AS prev_close,
           100.0 * (close - lag(close) OVER (PARTITION BY symbol ORDER BY quote_date))
                 / lag(close) OVER (PARTITION BY symbol ORDER BY quote_date) AS change
    FROM closes
) WHERE prev_close IS NOT NULL
