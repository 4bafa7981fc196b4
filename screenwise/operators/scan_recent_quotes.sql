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
SELECT symbol, quote_date, close, CAST(day_rank AS INTEGER) AS day_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY quote_date DESC) AS day_rank FROM closes
) WHERE day_rank <= 2
