"""Row-level payment predicates. Each returns null when its input column is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendprint.columns import BUSINESS, CATEGORY, TARGET, TIME
from spendprint.functions.clock import iso_weekday
from spendprint.settings import PaymentRules

_SATURDAY = 6


def is_business() -> Column:
    """Check whether the row is labelled as business."""
    return F.col(TARGET) == BUSINESS


def is_foreign(rules: PaymentRules) -> Column:
    """Check whether the merchant is outside the home country."""
    return F.col("country") != rules.home_country


def is_online(rules: PaymentRules) -> Column:
    """Check whether the payment used the online channel."""
    return F.col("channel") == rules.online_channel


def is_advertising(rules: PaymentRules) -> Column:
    """Check whether the merchant category is an advertising category."""
    return F.col(CATEGORY).isin(list(rules.advertising_categories))


def is_night(rules: PaymentRules) -> Column:
    """Check whether the payment was made between midnight and ``rules.night_ends_at_hour`` (exclusive)."""
    return F.hour(TIME) < rules.night_ends_at_hour


def is_weekend() -> Column:
    """Check whether the payment was made on a Saturday or Sunday."""
    return iso_weekday(TIME) >= _SATURDAY
