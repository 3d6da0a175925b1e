"""Column expressions for the price floor, forecast error metrics and price formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, format_string, sqrt, when

# Regulatory minimum settlement price, in R$/MWh.
PRICE_FLOOR = 61.07


def floored(price: Column, floor: float = PRICE_FLOOR) -> Column:
    """Clamp ``price`` to a minimum of ``floor``, preserving nulls."""
    return when(price < floor, floor).otherwise(price)


def mae(error: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(error))


def mse(error: Column) -> Column:
    """Return an aggregate expression for the mean squared error."""
    return avg(error * error)


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(mse(error))


def price_label(price: Column) -> Column:
    """A price as text such as ``R$ 1234.50/MWh``. Null stays null."""
    return when(price.isNotNull(), format_string("R$ %.2f/MWh", price))
