"""Exact arithmetic on quantities and monetary amounts, with no floating-point operations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def net_amount(
    quantity: ColumnOrName = "quantity", unit_price: ColumnOrName = "unit_price"
) -> Column:
    """Return the line amount before tax, or null if the price is null."""
    return as_column(quantity) * as_column(unit_price)


def compute_line_amounts(money_type: str = MONEY_TYPE) -> dict[str, Column]:
    """Compute net, tax and gross line amounts from ``quantity``, ``unit_price`` and ``tax_rate`` (a percentage).

    Each amount is rounded to cents once, half away from zero. Dividing by 100 would round twice, because Spark
    reduces the scale to 6 when decimal precision exceeds 38. Downcasting the product preserves the full scale of 7.
    """
    net = net_amount()
    tax = (net * F.col("tax_rate")).cast("decimal(34,5)") * F.lit("0.01").cast(
        "decimal(2,2)"
    )
    return {
        "total_excluding_tax": net.cast(money_type),
        "tax_amount": tax.cast(money_type),
        "total_including_tax": (net + tax).cast(money_type),
    }


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient truncated toward zero, or null if the divisor is 0."""
    return F.call_function("div", as_column(dividend), F.nullifzero(divisor))


def integer_mean(value: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Return a group's mean of non-null integers, truncated toward zero and optionally weighted by ``weight``."""
    value = as_column(value).cast("bigint")
    weight = F.lit(1) if weight is None else as_column(weight)
    return integer_divide(
        F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight))
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return a group's sum, or 0 if it has no non-null values."""
    return F.zeroifnull(F.sum(value))
