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
closes AS (
    SELECT symbol AS ticker, (DATE '1970-01-01' + CAST(floor((epoch_us(bar_ts) + 19800000000) / 86400000000.0) AS INTEGER)) AS day, arg_max(adj_close, bar_ts) AS close, arg_max(volume, bar_ts) AS volume
    FROM clean WHERE "interval" = '1d' GROUP BY ALL
),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before, row_number() OVER (ORDER BY day) AS i FROM (SELECT DISTINCT day FROM closes)),
good AS (SELECT * FROM closes WHERE close > 0 AND NOT isinf(close)),
listed AS (SELECT DISTINCT snapshot_date, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) || '.NS' AS ticker FROM listing_snapshots WHERE length(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) > 0),
held AS (SELECT d.*, (SELECT max(snapshot_date) FROM listing_snapshots s WHERE s.snapshot_date < d.day) AS snapshot_date FROM days d),
moves AS (
    SELECT h.day, h.i, count(l.ticker) AS members, count(a.close + b.close) AS priced,
        CAST(coalesce(sum(b.volume) FILTER (WHERE a.close IS NOT NULL), 0) AS BIGINT) AS volume, coalesce(avg(b.close / a.close - 1), 0) AS earned
    FROM held h LEFT JOIN listed l USING (snapshot_date)
    LEFT JOIN good b ON b.ticker = l.ticker AND b.day = h.day LEFT JOIN good a ON a.ticker = l.ticker AND a.day = h.before
    GROUP BY h.day, h.i
),
levels AS (SELECT *, 100 * product(1 + earned) OVER (ORDER BY day) AS level FROM moves),
steps AS (
    SELECT *, CASE WHEN volume < lag(volume) OVER (ORDER BY day) THEN 1 + (level - lag(level) OVER (ORDER BY day)) / lag(level) OVER (ORDER BY day) ELSE 1 END AS factor
    FROM levels
),
indexed AS (SELECT *, 100 * product(factor) OVER (ORDER BY day) AS nvi FROM steps),
seeded AS (SELECT *, avg(nvi) OVER (ORDER BY day ROWS BETWEEN 254 PRECEDING AND CURRENT ROW) AS mean FROM indexed),
rec(i, en) AS (
    SELECT i, NULL::DOUBLE FROM seeded WHERE i = 1
    UNION ALL
    SELECT n.i, CASE WHEN n.i < 255 THEN NULL WHEN n.i = 255 THEN n.mean ELSE r.en + 2.0 / 256 * (n.nvi - r.en) END
    FROM rec r JOIN seeded n ON n.i = r.i + 1
),
rounded AS (
    SELECT day AS trade_date, members, priced, volume, level, round_even(nvi * 100, 0) / 100 AS nvi, round_even(en * 100, 0) / 100 AS nvi_signal
    FROM seeded JOIN rec USING (i)
)
SELECT *, CASE WHEN nvi > nvi_signal THEN 'STABLE' ELSE 'WEAK' END AS status FROM rounded
