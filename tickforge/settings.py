"""Defaults shared by the jobs: clock, backfill start, currencies and limits.

Every operator takes these as parameters; the values here are the defaults
the published jobs use.
"""

import datetime as dt

# Start of the candle and FX backfill (UTC).
BACKFILL_START = dt.date(2025, 1, 1)
BACKFILL_START_MS = 1735689600000  # 2025-01-01 00:00 UTC in epoch milliseconds

# The data clock of the stored tables.
TODAY = dt.date(2026, 4, 1)
NOW = dt.datetime(2026, 4, 1, 0, 0, 0)
# The refresh run happens a day later than the stored clock.
REFRESH_NOW = dt.datetime(2026, 4, 2, 0, 0, 0)
# First hour of the incremental signal refresh.
SIGNALS_SINCE = dt.datetime(2026, 3, 25, 0, 0, 0)

# Quote asset of the tracked pairs and the FX pair.
QUOTE_ASSET = "USDT"
BASE_CURRENCY = "USD"
TARGET_CURRENCY = "NGN"

# Universe refresh: listing depth, coins chosen, minimum age before a refresh.
LISTING_DEPTH = 25
TOP_COINS = 10
REFRESH_TTL_HOURS = 23

# One candle page holds at most this many one-hour candles.
PAGE_LIMIT = 1000

# Signal frames, counted in rows.
MOVING_AVERAGE_ROWS = 168
RSI_ROWS = 14
TOP_RANK = 5

# A stream takes this many landed files into one micro-batch at most.
FILES_PER_BATCH = 1000