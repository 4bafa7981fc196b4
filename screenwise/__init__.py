"""screenwise: technical-analysis screening of market bars on Apache Spark.

The library turns provider price bars, exchange trade prints and index quotes
into per-bar indicators (MACD, RSI, Stochastic RSI, Negative Volume Index), a
dated signal table maintained by idempotent upserts, and the screens a
dashboard shows: ranked BUY and SELL picks, a market-health flag, symbol search
and a world-index panel.

Everything is a DataFrame transformation; see ``screenwise.jobs`` for the
ready-made jobs that read a folder of tables.
"""
