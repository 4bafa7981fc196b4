WITH resolved AS (
    SELECT symbol, "interval", bar_ts, open, high, low, close, adj_close, volume, fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, "interval", bar_ts ORDER BY fetched_at DESC) AS rn
        FROM price_bars
    )
    WHERE rn = 1
),
intra AS (
    SELECT symbol, bar_ts, open, high, low, close, adj_close, volume FROM resolved WHERE "interval" = '15m'
),
intra_as_of AS (SELECT max(bar_ts) AS as_of FROM intra),
intra_win AS (
    SELECT i.* FROM intra i, intra_as_of a
    WHERE make_timestamp(epoch_us(i.bar_ts)) > make_timestamp(epoch_us(a.as_of)) - INTERVAL 1 MONTH AND i.bar_ts <= a.as_of
),
built AS (
    WITH t AS (
    SELECT trade_id, symbol, ts, price, quantity, ingest_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_ts) AS rn FROM trades
    ) WHERE rn = 1
),
v AS (SELECT * FROM t WHERE price > 0 AND NOT isnan(price) AND quantity > 0)
, b AS (SELECT *, make_timestamptz(CAST(floor(epoch_us(ts) / 900000000.0) AS BIGINT) * 900000000) AS bar_ts FROM v)
SELECT symbol, bar_ts, arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS trade_count
FROM b GROUP BY symbol, bar_ts
),
traded AS (
    SELECT b.* FROM built b, intra_as_of a
    WHERE make_timestamp(epoch_us(b.bar_ts)) > make_timestamp(epoch_us(a.as_of)) - INTERVAL 1 MONTH AND b.bar_ts <= a.as_of
),
both_sides AS (
    SELECT symbol, bar_ts, p.symbol IS NOT NULL AS provided, t.symbol IS NOT NULL AS was_traded,
           p.symbol IS NOT NULL AND t.symbol IS NOT NULL AS matched,
           p.close AS p_close, t.close AS t_close, p.volume AS p_volume, t.volume AS t_volume
    FROM intra_win p FULL JOIN traded t USING (symbol, bar_ts)
)
SELECT symbol, (DATE '1970-01-01' + CAST(floor((epoch_us(bar_ts) + 19800000000) / 86400000000.0) AS INTEGER)) AS trade_date,
       count(*) FILTER (WHERE provided) AS provider_bars, count(*) FILTER (WHERE was_traded) AS trade_bars,
       count(*) FILTER (WHERE matched) AS matched_bars,
       CAST(coalesce(sum(p_volume) FILTER (WHERE matched AND p_volume IS NOT NULL), 0) AS BIGINT) AS provider_volume,
       CAST(coalesce(sum(t_volume) FILTER (WHERE matched AND p_volume IS NOT NULL), 0) AS BIGINT) AS trade_volume,
       max(abs(t_close / p_close - 1)) FILTER (WHERE matched AND p_close > 0 AND NOT isinf(p_close) AND NOT isnan(p_close)) AS max_close_gap
FROM both_sides GROUP BY symbol, trade_date
