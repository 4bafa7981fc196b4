SELECT symbol, symbol || '.NS' AS ticker FROM instruments WHERE symbol IS NOT NULL
