WITH s AS (
    SELECT ticker, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, CASE WHEN isnan(stoch_k) THEN NULL ELSE stoch_k END AS stoch_k, CASE WHEN isnan(macd_black) THEN NULL ELSE macd_black END AS macd_black, CASE WHEN isnan(macd_red) THEN NULL ELSE macd_red END AS macd_red, CASE WHEN isnan(nvi_black) THEN NULL ELSE nvi_black END AS nvi_black, CASE WHEN isnan(nvi_red) THEN NULL ELSE nvi_red END AS nvi_red, trade_date, updated_at
    FROM signal_history
)
, last AS (
    SELECT ticker, trade_date, arg_max(struct_pack(price, stoch_k, macd_black, macd_red, nvi_black, nvi_red, emitted_at), batch_id) AS r
    FROM signal_batches GROUP BY ticker, trade_date
),
bn AS (
    SELECT ticker, CASE WHEN isnan(r.price) THEN NULL ELSE r.price END AS price, CASE WHEN isnan(r.stoch_k) THEN NULL ELSE r.stoch_k END AS stoch_k, CASE WHEN isnan(r.macd_black) THEN NULL ELSE r.macd_black END AS macd_black, CASE WHEN isnan(r.macd_red) THEN NULL ELSE r.macd_red END AS macd_red, CASE WHEN isnan(r.nvi_black) THEN NULL ELSE r.nvi_black END AS nvi_black, CASE WHEN isnan(r.nvi_red) THEN NULL ELSE r.nvi_red END AS nvi_red,
           trade_date, r.emitted_at AS updated_at
    FROM last
)
SELECT * FROM s WHERE (ticker, trade_date) NOT IN (SELECT (ticker, trade_date) FROM bn)
UNION ALL
SELECT * FROM bn
