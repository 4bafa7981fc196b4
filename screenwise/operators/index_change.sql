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
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY quote_date DESC) AS day_rank FROM closes
),
chg AS (
    SELECT a.symbol, a.close AS price, 100.0 * (a.close - b.close) / b.close AS change
    FROM ranked a JOIN ranked b ON a.symbol = b.symbol AND a.day_rank = 1 AND b.day_rank = 2
)
SELECT * FROM chg
