"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first and last year of the market crisis.
CRISIS_YEARS = (2008, 2009)
REGIMES = ("before", "crisis", "after")


def weekday_name(date: Column | str) -> Column:
    """Return the full English weekday name, regardless of locale."""
    names = "array('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')"
    return F.get(F.expr(names), F.weekday(date))


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def market_regime(year: Column) -> Column:
    """Classify a year as before, during or after the market crisis."""
    start_year, end_year = CRISIS_YEARS
    before, crisis, after = REGIMES
    return (
        F.when(year < start_year, before)
        .when(year <= end_year, crisis)
        .when(year > end_year, after)
    )
