"""Business measures and column expressions shared by the analyses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecary.sources.store import Store

TOTAL_MONEY = "decimal(38,2)"

# Prescription-flag spellings that mean "no prescription needed", compared
# after trimming and lower-casing.
NON_PRESCRIPTION_FLAGS = ("0", "false", "f", "no", "n")

AsOf = "dt.date | str | None"


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The analysis date as a date column; today when not given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def as_of_midnight(as_of: dt.date | str | None) -> Column:
    """Midnight of the analysis date as a wall-clock (zone-less) timestamp."""
    return as_of_date(as_of).cast("timestamp_ntz")


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum widened to decimal(38,2); nulls skipped, null if none."""
    return F.sum(col).cast(TOTAL_MONEY)


def line_profit(
    price: Column | str = "price_at_sale",
    cost: Column | str = "wholesale_price",
    quantity: Column | str = "quantity_sold",
) -> Column:
    """(price at sale - batch wholesale price) x units, exact decimal(22,2)."""
    p = F.col(price) if isinstance(price, str) else price
    c = F.col(cost) if isinstance(cost, str) else cost
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return ((p - c) * q).cast("decimal(22,2)")


def stock_value(
    quantity: Column | str = "stock_quantity", cost: Column | str = "wholesale_price"
) -> Column:
    """Units on hand x unit cost, exact decimal."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    c = F.col(cost) if isinstance(cost, str) else cost
    return q * c


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null for a zero or null divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """ratio x 100 as a double."""
    return ratio(numerator, denominator) * F.lit(100.0)


def month_label(ts: Column | str = "transaction_date") -> Column:
    """'yyyy-MM' of a wall-clock timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def weekday_name(ts: Column | str = "transaction_date") -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(ts, "EEEE")


def is_non_prescription(flag: Column | str = "requires_prescription") -> Column:
    """True only for flags that clearly mean no prescription; null and other text are false."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(F.lower(F.trim(c)).isin(*NON_PRESCRIPTION_FLAGS), F.lit(False))


def markup_below(
    retail: Column | str = "retail_price",
    cost: Column | str = "wholesale_price",
    min_markup: Decimal | str | float = Decimal("0.10"),
) -> Column:
    """True when (retail - cost) / cost < min_markup, decided exactly in decimals.

    The division is never evaluated: for a positive cost the test is
    retail - cost < min_markup x cost, and for a negative cost the inequality
    flips. A zero or null cost, or a null retail price, gives false.
    """
    r = F.col(retail) if isinstance(retail, str) else retail
    c = F.col(cost) if isinstance(cost, str) else cost
    m = F.lit(Decimal(str(min_markup)))
    diff = r - c
    return F.coalesce(
        F.when(c > 0, diff < m * c).when(c < 0, diff > m * c).otherwise(F.lit(False)),
        F.lit(False),
    )


def markup_percentage(
    retail: Column | str = "retail_price", cost: Column | str = "wholesale_price"
) -> Column:
    """(retail - cost) / cost x 100 as a double; null for a zero cost."""
    r = F.col(retail) if isinstance(retail, str) else retail
    c = F.col(cost) if isinstance(cost, str) else cost
    return percent(r - c, c)


def lines_with_batch(store: Store, *batch_columns: str) -> DataFrame:
    """Invoice lines inner-joined to their batch on batch_id.

    Lines with a null or unknown batch drop out. Only the requested batch
    columns are carried, so the batch scan reads just those.
    """
    batches = store.batches.select("batch_id", *batch_columns)
    return store.invoice_lines.join(batches, "batch_id", "inner")


def lines_with_product(store: Store, *medicine_columns: str) -> DataFrame:
    """Lines joined to batches (cost) and to medicines, carrying the asked-for catalog columns."""
    lines = lines_with_batch(store, "medicine_id", "wholesale_price")
    meds = store.medicines.select("medicine_id", *medicine_columns)
    return lines.join(meds, "medicine_id", "inner")
