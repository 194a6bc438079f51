"""Seasonality, weekday, trend and event multipliers applied to base demand."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, weekday, when

from shelfline.functions.measures import column, ratio

# Demand relative to base, January to December.
MONTH_INDEX = (0.75, 0.80, 0.90, 0.95, 1.00, 0.85, 0.80, 1.10, 1.15, 1.05, 1.40, 1.30)

# Demand relative to base, Monday to Sunday.
WEEKDAY_INDEX = (1.05, 1.10, 1.08, 1.06, 0.95, 0.35, 0.30)

# Back-to-school uplift: the affected categories, the affected months and the multiplier.
SCHOOL_CATEGORIES = ("Laptops", "Tablets", "Laptop-Bags")
SCHOOL_MONTHS = (8, 9)
SCHOOL_UPLIFT = 1.2

# Categories with year-round demand. Their month index is averaged with the stable factor to dampen seasonality.
STABLE_CATEGORIES = ("Keyboards", "Mice", "USB-C-Cables")
STABLE_DEMAND_FACTOR = 0.9

YEARLY_GROWTH = 0.30
DAYS_PER_YEAR = 365.25

# Fraction by which an event's multiplier has decayed on its last day.
EVENT_DECAY = 0.3


def _lookup_by_index(values: Sequence[float], index: Column) -> Column:
    return lit(list(values))[index]


def seasonal_factor(day: Column | str, category: Column | str) -> Column:
    """Return the seasonal demand multiplier for a date and category."""
    month, category = F.month(day), column(category)
    month_factor = _lookup_by_index(MONTH_INDEX, month - 1)
    return (
        when(
            category.isin(*SCHOOL_CATEGORIES) & month.isin(*SCHOOL_MONTHS),
            month_factor * SCHOOL_UPLIFT,
        )
        .when(
            category.isin(*STABLE_CATEGORIES), (month_factor + STABLE_DEMAND_FACTOR) / 2
        )
        .otherwise(month_factor)
    )


def weekday_factor(day: Column | str) -> Column:
    """Return the day-of-week demand multiplier. Business customers order little at weekends."""
    return _lookup_by_index(WEEKDAY_INDEX, weekday(day))


def trend_factor(
    day: Column | str, base_date: date, growth_rate: float = YEARLY_GROWTH
) -> Column:
    """Return the compound annual growth multiplier relative to `base_date`."""
    return F.pow(lit(1 + growth_rate), datediff(day, lit(base_date)) / DAYS_PER_YEAR)


def decayed_multiplier(
    multiplier: Column | str,
    days_elapsed: Column | str,
    duration_days: Column | str,
    decay: float = EVENT_DECAY,
) -> Column:
    """Return an event's linearly decayed multiplier `days_elapsed` days after its start.

    Decay applies to the whole multiplier, not just its distance from 1, so a multiplier below 1 drops further and
    a mild uplift can end below 1. Events with a duration of 0 do not decay.
    """
    elapsed_fraction = coalesce(ratio(days_elapsed, duration_days), lit(0.0))
    return column(multiplier).cast("double") * (1 - decay * elapsed_fraction)
