SELECT max(trade_date) AS latest FROM signal_history
