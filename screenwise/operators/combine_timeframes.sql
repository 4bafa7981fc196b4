WITH RECURSIVE resolved AS (
    SELECT symbol, "interval", bar_ts, open, high, low, close, adj_close, volume, fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, "interval", bar_ts ORDER BY fetched_at DESC) AS rn
        FROM price_bars
    )
    WHERE rn = 1
),
daily AS (
    SELECT symbol, (DATE '1970-01-01' + CAST(floor((epoch_us(bar_ts) + 19800000000) / 86400000000.0) AS INTEGER)) AS trade_date, bar_ts, open, high, low, close, adj_close, volume
    FROM resolved
    WHERE "interval" = '1d'
),
daily_as_of AS (SELECT max(trade_date) AS as_of FROM daily),
daily_win AS (
    SELECT d.* FROM daily d, daily_as_of a
    WHERE d.trade_date > a.as_of - INTERVAL 36 MONTH AND d.trade_date <= a.as_of
),
intra AS (
    SELECT symbol, bar_ts, open, high, low, close, adj_close, volume FROM resolved WHERE "interval" = '15m'
),
intra_as_of AS (SELECT max(bar_ts) AS as_of FROM intra),
intra_win AS (
    SELECT i.* FROM intra i, intra_as_of a
    WHERE make_timestamp(epoch_us(i.bar_ts)) > make_timestamp(epoch_us(a.as_of)) - INTERVAL 1 MONTH AND i.bar_ts <= a.as_of
),
clean AS (
    SELECT symbol, '1d' AS "interval", bar_ts, open, high, low, close, adj_close, volume FROM daily_win
    WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close) AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL
    UNION ALL
    SELECT symbol, '15m' AS "interval", bar_ts, open, high, low, close, adj_close, volume FROM intra_win
    WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close) AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL
),
listed AS (
    SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) || '.NS' AS ticker
    FROM instruments
    WHERE symbol IS NOT NULL AND length(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) > 0
),
universe AS (
    SELECT ticker FROM listed
    UNION ALL
    SELECT e.ticker FROM (VALUES ('SILVERBEES.NS'), ('GOLDBEES.NS')) e(ticker)
    WHERE e.ticker NOT IN (SELECT ticker FROM listed)
),
series AS (
    SELECT symbol AS ticker, "interval" AS timeframe, bar_ts, adj_close AS close, volume
    FROM clean WHERE symbol IN (SELECT ticker FROM universe)
),
usable AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY ticker, timeframe) AS n,
               min(close) OVER (PARTITION BY ticker, timeframe) AS lo
        FROM series
    ) WHERE n >= 260 AND lo > 0
)
, stepped AS (
    SELECT ticker, timeframe, bar_ts, close, volume,
           row_number() OVER w AS i,
           close - lag(close) OVER w AS d,
           CASE WHEN volume < lag(volume) OVER w
                THEN 1 + (close - lag(close) OVER w) / lag(close) OVER w ELSE 1.0 END AS factor
    FROM usable
    WINDOW w AS (PARTITION BY ticker, timeframe ORDER BY bar_ts)
),
numbered AS (
    SELECT *, 100 * product(factor) OVER (PARTITION BY ticker, timeframe ORDER BY i
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nvi
    FROM stepped
),
seeded AS (
    SELECT *,
           avg(close) OVER (PARTITION BY ticker, timeframe ORDER BY i ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS m12,
           avg(close) OVER (PARTITION BY ticker, timeframe ORDER BY i ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS m26,
           avg(nvi) OVER (PARTITION BY ticker, timeframe ORDER BY i ROWS BETWEEN 254 PRECEDING AND CURRENT ROW) AS m255,
           greatest(d, 0) AS gain, greatest(-d, 0) AS loss
    FROM numbered
),
rec(ticker, timeframe, i, e12, e26, macd, s9, sig, g2, l2, g14, l14, en) AS (
    SELECT ticker, timeframe, i, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
           NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
    FROM seeded WHERE i = 1
    UNION ALL
    SELECT n.ticker, n.timeframe, n.i,
           x.e12, x.e26, x.e12 - x.e26,
           CASE WHEN n.i BETWEEN 26 AND 34 THEN coalesce(r.s9, 0) + (x.e12 - x.e26) END,
           CASE WHEN n.i < 34 THEN NULL
                WHEN n.i = 34 THEN (coalesce(r.s9, 0) + (x.e12 - x.e26)) / 9
                ELSE r.sig + 2.0 / 10 * ((x.e12 - x.e26) - r.sig) END,
           CASE WHEN n.i = 2 THEN n.gain ELSE r.g2 + (n.gain - r.g2) / 2 END,
           CASE WHEN n.i = 2 THEN n.loss ELSE r.l2 + (n.loss - r.l2) / 2 END,
           CASE WHEN n.i = 2 THEN n.gain ELSE r.g14 + (n.gain - r.g14) / 14 END,
           CASE WHEN n.i = 2 THEN n.loss ELSE r.l14 + (n.loss - r.l14) / 14 END,
           CASE WHEN n.i < 255 THEN NULL WHEN n.i = 255 THEN n.m255 ELSE r.en + 2.0 / 256 * (n.nvi - r.en) END
    FROM rec r
    JOIN seeded n ON n.ticker = r.ticker AND n.timeframe = r.timeframe AND n.i = r.i + 1
    CROSS JOIN LATERAL (
        SELECT CASE WHEN n.i < 12 THEN NULL WHEN n.i = 12 THEN n.m12 ELSE r.e12 + 2.0 / 13 * (n.close - r.e12) END AS e12,
               CASE WHEN n.i < 26 THEN NULL WHEN n.i = 26 THEN n.m26 ELSE r.e26 + 2.0 / 27 * (n.close - r.e26) END AS e26
    ) x
),
ind AS (
    SELECT n.ticker, n.timeframe, n.bar_ts, n.close, n.volume, n.i, r.macd, r.sig AS macd_signal,
           CASE WHEN r.g2 + r.l2 = 0 THEN NULL ELSE 100 * r.g2 / (r.g2 + r.l2) END AS rsi_2,
           CASE WHEN r.g14 + r.l14 = 0 THEN NULL ELSE 100 * r.g14 / (r.g14 + r.l14) END AS rsi_14,
           n.nvi, r.en AS nvi_signal
    FROM seeded n JOIN rec r USING (ticker, timeframe, i)
),
stoch AS (
    SELECT *,
           CASE WHEN count(rsi_14) OVER f14 = 14 THEN
               CASE WHEN max(rsi_14) OVER f14 = min(rsi_14) OVER f14 THEN 0.0
                    ELSE 100 * (rsi_14 - min(rsi_14) OVER f14) / (max(rsi_14) OVER f14 - min(rsi_14) OVER f14) END
           END AS s
    FROM ind
    WINDOW f14 AS (PARTITION BY ticker, timeframe ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
k AS (
    SELECT *, CASE WHEN count(s) OVER f3 = 3 THEN avg(s) OVER f3 END AS stoch_k
    FROM stoch
    WINDOW f3 AS (PARTITION BY ticker, timeframe ORDER BY i ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
full_ind AS (
    SELECT *, CASE WHEN count(stoch_k) OVER f3 = 3 THEN avg(stoch_k) OVER f3 END AS stoch_d
    FROM k
    WINDOW f3 AS (PARTITION BY ticker, timeframe ORDER BY i ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
, last AS (SELECT * FROM full_ind QUALIFY row_number() OVER (PARTITION BY ticker, timeframe ORDER BY bar_ts DESC) = 1),
snap AS (
    SELECT ticker, timeframe, CASE WHEN close IS NULL OR isnan(close) THEN NULL ELSE round_even(close * 100, 0) / 100 + 0.0 END AS price, CASE WHEN macd IS NULL OR isnan(macd) THEN NULL ELSE round_even(macd * 100, 0) / 100 + 0.0 END AS macd, CASE WHEN macd_signal IS NULL OR isnan(macd_signal) THEN NULL ELSE round_even(macd_signal * 100, 0) / 100 + 0.0 END AS macd_signal, CASE WHEN rsi_2 IS NULL OR isnan(rsi_2) THEN NULL ELSE round_even(rsi_2 * 100, 0) / 100 + 0.0 END AS rsi_2, CASE WHEN rsi_14 IS NULL OR isnan(rsi_14) THEN NULL ELSE round_even(rsi_14 * 100, 0) / 100 + 0.0 END AS rsi_14, CASE WHEN stoch_k IS NULL OR isnan(stoch_k) THEN NULL ELSE round_even(stoch_k * 100, 0) / 100 + 0.0 END AS stoch_k, CASE WHEN stoch_d IS NULL OR isnan(stoch_d) THEN NULL ELSE round_even(stoch_d * 100, 0) / 100 + 0.0 END AS stoch_d, CASE WHEN nvi IS NULL OR isnan(nvi) THEN NULL ELSE round_even(nvi * 100, 0) / 100 + 0.0 END AS nvi, CASE WHEN nvi_signal IS NULL OR isnan(nvi_signal) THEN NULL ELSE round_even(nvi_signal * 100, 0) / 100 + 0.0 END AS nvi_signal
    FROM last
),
combined AS (
    SELECT ticker, max(price) FILTER (WHERE timeframe = '1d') AS d1_price, max(macd) FILTER (WHERE timeframe = '1d') AS d1_macd, max(macd_signal) FILTER (WHERE timeframe = '1d') AS d1_macd_signal, max(rsi_2) FILTER (WHERE timeframe = '1d') AS d1_rsi_2, max(rsi_14) FILTER (WHERE timeframe = '1d') AS d1_rsi_14, max(stoch_k) FILTER (WHERE timeframe = '1d') AS d1_stoch_k, max(stoch_d) FILTER (WHERE timeframe = '1d') AS d1_stoch_d, max(nvi) FILTER (WHERE timeframe = '1d') AS d1_nvi, max(nvi_signal) FILTER (WHERE timeframe = '1d') AS d1_nvi_signal, max(price) FILTER (WHERE timeframe = '15m') AS m15_price, max(macd) FILTER (WHERE timeframe = '15m') AS m15_macd, max(macd_signal) FILTER (WHERE timeframe = '15m') AS m15_macd_signal, max(rsi_2) FILTER (WHERE timeframe = '15m') AS m15_rsi_2, max(rsi_14) FILTER (WHERE timeframe = '15m') AS m15_rsi_14, max(stoch_k) FILTER (WHERE timeframe = '15m') AS m15_stoch_k, max(stoch_d) FILTER (WHERE timeframe = '15m') AS m15_stoch_d, max(nvi) FILTER (WHERE timeframe = '15m') AS m15_nvi, max(nvi_signal) FILTER (WHERE timeframe = '15m') AS m15_nvi_signal
    FROM snap GROUP BY ticker
    HAVING count(*) FILTER (WHERE timeframe = '1d') > 0 AND count(*) FILTER (WHERE timeframe = '15m') > 0
),
td AS (
    SELECT max(DATE '1970-01-01' + CAST(floor((epoch_us(bar_ts) + 19800000000) / 86400000000.0) AS INTEGER)) AS d
    FROM price_bars WHERE "interval" = '1d'
),
records AS (
    SELECT ticker, d1_price AS price, d1_stoch_k AS stoch_k, m15_macd AS macd_black, m15_macd_signal AS macd_red,
           d1_nvi AS nvi_black, d1_nvi_signal AS nvi_red, (SELECT d FROM td) AS trade_date
    FROM combined
)
SELECT * FROM combined
