"""Parsers for prices, delivery fees and delivery times in store page text.

Parsing is deliberately simple to keep values comparable with historical data: the first number
is used ('3x2 $90' parses as 3) and a comma is always a thousands separator ('12,50' parses as 1250).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions import ColumnOrName, as_column
from basketwatch.functions.text import WHITE_SPACE

NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
MINUTE_RANGE_PATTERN = rf"(?<![0-9])([0-9]++){WHITE_SPACE}*+-{WHITE_SPACE}*+([0-9]+)"

# Keywords that platforms use to advertise free delivery.
FREE_DELIVERY_WORDS = ("gratis", "free")


def read_price(text: ColumnOrName) -> Column:
    """Parse the first number after removing commas and spaces; return null if there are no digits."""
    return F.regexp_substr(F.translate(text, ", ", ""), F.lit(NUMBER_PATTERN)).try_cast(
        "double"
    )


def read_fee(text: ColumnOrName) -> Column:
    """Return zero if the text advertises free delivery; otherwise parse it as a price."""
    return F.when(F.lower(text).rlike("|".join(FREE_DELIVERY_WORDS)), 0.0).otherwise(
        read_price(text)
    )


def read_minutes(text: ColumnOrName) -> Column:
    """Return the midpoint of the first range (e.g. '15-25') rounded down, or the first integer if there is no range.

    The result is null if the text has no digits or a parsed number overflows a 32-bit integer.
    """
    low, high = (
        F.regexp_extract(text, MINUTE_RANGE_PATTERN, group)
        .try_cast("int")
        .cast("bigint")
        for group in (1, 2)
    )
    first_integer = F.regexp_substr(text, F.lit("[0-9]+")).try_cast("int")
    return F.when(
        as_column(text).rlike(MINUTE_RANGE_PATTERN),
        F.floor((low + high) / 2).cast("int"),
    ).otherwise(first_integer)


def order_total() -> Column:
    """Sum the product price and fees, treating null fees as zero; return null if the price is null."""
    return F.expr(
        "product_price + coalesce(delivery_fee, 0) + coalesce(service_fee, 0)"
    )
