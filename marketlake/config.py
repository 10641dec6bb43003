"""Default parameters of the jobs.

Every job takes these as keyword arguments; the defaults describe the lake
snapshot the jobs are normally pointed at.
"""

from datetime import datetime

# Reporting time of the snapshot: reports are stamped with it and the
# "last N days" dashboards count back from it.
AS_OF = datetime(2026, 10, 16, 0, 0, 0)

# Coin whose share of the total market cap is reported as dominance.
LEAD_COIN = "aurelion"

# Coin shown by the single-coin indicator chart when none is chosen.
DEFAULT_CHART_COIN = "aurelion"

# Dashboard look-back windows.
RECENT_CANDLE_DAYS = 7
RECENT_INDICATOR_DAYS = 30

# Number of coins in the top-movers report and runs in the run-health view.
TOP_MOVERS_LIMIT = 10
RECENT_RUNS_LIMIT = 20

# Only venue whose candle responses are landed.
PRIMARY_EXCHANGE = "binance"

# Length in hours of each candle interval the lake knows.
INTERVAL_HOURS = {"1h": 1, "4h": 4, "1d": 24}
