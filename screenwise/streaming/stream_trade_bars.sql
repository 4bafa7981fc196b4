WITH t AS (
    SELECT trade_id, symbol, ts, price, quantity, ingest_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts) AS rn FROM trades
    ) WHERE rn = 1
),
v AS (SELECT * FROM t WHERE price > 0 AND NOT isnan(price) AND quantity > 0)
, b0 AS (SELECT *, make_timestamptz(CAST(floor(epoch_us(ts) / 900000000.0) AS BIGINT) * 900000000) AS bar_ts FROM v),
b AS (SELECT * FROM b0 WHERE epoch_us(ingest_ts) <= epoch_us(bar_ts) + 900000000 + 3600000000)
SELECT symbol, bar_ts, arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS trade_count
FROM b GROUP BY symbol, bar_ts
