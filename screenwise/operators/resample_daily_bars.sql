WITH t AS (
    SELECT trade_id, symbol, ts, price, quantity, ingest_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts) AS rn FROM trades
    ) WHERE rn = 1
),
v AS (SELECT * FROM t WHERE price > 0 AND NOT isnan(price) AND quantity > 0)
, b AS (SELECT *, (DATE '1970-01-01' + CAST(floor((epoch_us(ts) + 19800000000) / 86400000000.0) AS INTEGER)) AS trade_date FROM v)
SELECT symbol, trade_date,
       make_timestamptz((CAST(trade_date - DATE '1970-01-01' AS BIGINT) * 86400 - 19800) * 1000000) AS bar_ts,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS trade_count
FROM b GROUP BY symbol, trade_date
