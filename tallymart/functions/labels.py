"""Grouping labels for reports. Source casing is inconsistent, so values are lowercased for comparison."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

# Delivery SLA, in calendar days from purchase.
DELIVERY_LIMIT_DAYS = 14


@dataclass(frozen=True)
class Bands:
    """Band labels with inclusive upper bounds in ascending order, plus a label for values above the last bound."""

    up_to: dict[str, int | Decimal]
    above: str

    def label(self, value: Column) -> Column:
        """Return the band label for a value, or null if the value is null."""
        band = when(value > max(self.up_to.values()), self.above)
        for name, upper_bound in self.up_to.items():
            band = band.when(value <= upper_bound, name)
        return band


DELIVERY_BANDS = Bands(
    {"Fast": 3, "Normal": 7, "Slow": DELIVERY_LIMIT_DAYS}, above="Very Slow"
)
AGE_GROUPS = Bands({"under 25": 24, "25-44": 44, "45-64": 64}, above="65 and over")
DISCOUNT_BANDS = Bands(
    {
        "none": 0,
        "1-10": Decimal("0.10"),
        "11-20": Decimal("0.20"),
        "21-30": Decimal("0.30"),
    },
    above="over 30",
)
# Customer type by delivered order count.
CUSTOMER_TYPES = Bands({"Unknown": 0, "One-time": 1}, above="Repeat")


def is_delivered() -> Column:
    return lower("order_status") == "delivered"


def is_canceled() -> Column:
    return lower("order_status") == "canceled"


def category() -> Column:
    return lower("product_category_name").alias("category")


def segment() -> Column:
    return lower("customer_segment").alias("segment")
