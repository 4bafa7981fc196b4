WITH listed AS (
    SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) || '.NS' AS ticker
    FROM instruments
    WHERE symbol IS NOT NULL AND length(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) > 0
),
universe AS (
    SELECT ticker FROM listed
    UNION ALL
    SELECT e.ticker FROM (VALUES ('SILVERBEES.NS'), ('GOLDBEES.NS')) e(ticker)
    WHERE e.ticker NOT IN (SELECT ticker FROM listed)
)
SELECT ticker FROM universe
