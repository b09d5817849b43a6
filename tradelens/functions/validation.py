"""Strict casts for external string input. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.amounts import MONEY_TYPE


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def to_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 digits."""
    return _cast_matching(text, r"\d{1,18}", "bigint")


def to_price(text: Column) -> Column:
    """Parse a price with 1 to 16 integer digits and at most two decimal places."""
    return _cast_matching(text, r"\d{1,16}(\.\d{1,2})?", MONEY_TYPE)


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return _cast_matching(text, r"(?!0000)\d{4}-\d{2}-\d{2}", "date")


def to_name(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty or contains only spaces."""
    return F.when(F.rtrim(text) != "", text)
