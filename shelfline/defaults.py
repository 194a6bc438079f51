"""Default business calendar for analyses, used unless the caller overrides it."""

from datetime import date

from shelfline.functions.dates import Period

HISTORY_PERIOD = Period(date(2023, 1, 1), date(2024, 12, 31))

# Black Friday 2023.
PEAK_EVENT_PERIOD = Period.of_event(date(2023, 11, 24), duration_days=4)

# The laptop supply disruption of March 2024.
DISRUPTION_PERIOD = Period.of_event(date(2024, 3, 10), duration_days=21)
DISRUPTED_CATEGORY = "Laptops"

# Order plans are backtested against this quarter's demand.
PLAN_BACKTEST_PERIOD = Period(date(2024, 10, 1), date(2024, 12, 31))
