WITH t AS (
    SELECT trade_id, symbol, ts, price, quantity, ingest_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts) AS rn FROM trades
    ) WHERE rn = 1
),
v AS (SELECT * FROM t WHERE price > 0 AND NOT isnan(price) AND quantity > 0)
SELECT * FROM t
