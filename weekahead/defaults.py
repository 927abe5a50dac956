"""Default settings for the weekly strategy. Jobs and operators accept overrides as arguments."""

from datetime import date

# The index that a pick must outperform. It is stored like any other symbol.
BENCHMARK = "^GSPC"

# The earliest date of price history to ingest.
HISTORY_START = date(2020, 1, 1)

# The first Friday of the backtest; models are trained only on earlier weeks.
BACKTEST_CUTOFF = date(2023, 6, 23)

# To pass the screen, a symbol must outperform on more than SCREEN_THRESHOLD of its last five bars.
SCREEN_BARS = 5
SCREEN_THRESHOLD = 3

# The number of candidate features selected for the models.
SELECTED_FEATURES = 23
