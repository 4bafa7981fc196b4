"""Constants of the screening rules, with their conventional defaults."""

# Provider suffix appended to exchange symbols.
EXCHANGE_SUFFIX = ".NS"

# Funds always added to the screened universe.
EXTRA_TICKERS = ("SILVERBEES.NS", "GOLDBEES.NS")

# Universe used when the exchange listing cannot be read.
FALLBACK_TICKERS = ("RELIANCE.NS", "TCS.NS", "HDFCBANK.NS")

# Exchange local time is UTC+05:30 with no daylight saving.
LOCAL_OFFSET_SECONDS = 5 * 3600 + 30 * 60

DAILY = "1d"
INTRADAY = "15m"
TIMEFRAMES = (DAILY, INTRADAY)

# Lookbacks: daily bars over three calendar years, 15-minute bars over one month.
DAILY_LOOKBACK_MONTHS = 36
INTRADAY_LOOKBACK_MONTHS = 1

# A series needs this many clean bars before any metric is trusted.
MIN_BARS = 260

# Indicator parameters.
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
RSI_SHORT, RSI_LONG = 2, 14
STOCH_LENGTH, STOCH_K, STOCH_D = 14, 3, 3
NVI_BASE = 100.0
NVI_SIGNAL_LENGTH = 255

# Screen thresholds on the daily %K.
BUY_K_MAX = 40.0
SELL_K_MIN = 75.0
TOP_N = 10

# Ticker whose daily NVI stands for the health of the market.
HEALTH_PROXY = "RELIANCE.NS"

SNAPSHOT_PREFIX = "Cloud Vault - "
CURRENCY_SIGN = "₹"

# Streaming defaults.
LATE_TRADE_ALLOWANCE_MINUTES = 60
INDEX_REFRESH_SECONDS = 300
