SELECT 'Cloud Vault - ' || strftime(max(trade_date), '%Y-%m-%d') AS label FROM signal_history HAVING max(trade_date) IS NOT NULL
