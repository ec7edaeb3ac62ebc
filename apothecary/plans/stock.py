"""Stock over time, what to order, and who is affected by a batch.

Deliveries and shelf counts come from the stock log. Rows repeated verbatim count once here; lines
that share a line_id but differ count each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecary.functions.measures import TOTAL_MONEY, as_of_date, as_of_midnight, percent, ratio
from apothecary.functions.partitions import distinct_within, parts_for
from apothecary.sources.store import Store

AsOf = dt.date | str | None

_WHITE_SPACE = " \t\n\x0b\f\r"


def _plain(text: str) -> Column:
    """Text without surrounding white space, in lower case."""
    return F.lower(F.btrim(F.col(text), F.lit(_WHITE_SPACE)))


def ingredient_names(listed: str) -> Column:
    """The ingredients listed between plus signs, in lower case; empty ones are left out."""
    named = F.transform(F.split(F.lower(listed), "[+]"), lambda part: F.btrim(part, F.lit(_WHITE_SPACE)))
    return F.filter(named, lambda part: part != "")


def logged(store: Store, entry_type: str) -> DataFrame:
    """Stock log entries of a type such as "count" or "delivery", however it is spelled."""
    return store.stock_log.where(_plain("entry_type") == entry_type)


def sales_lines(store: Store, when: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """Distinct lines with the time and member of their invoice, of those sold ``when``.

    If only some ``columns`` are asked for, lines that agree in them and in the invoice are one.
    """
    invoices = store.invoices.select("invoice_id", "transaction_date", "member_id")
    invoices = invoices.where(F.col("transaction_date").isNotNull() if when is None else when)
    lines = store.invoice_lines.select("invoice_id", *columns) if columns else store.invoice_lines
    parts = parts_for(store.invoice_lines)
    return distinct_within(lines, parts, "invoice_id").join(distinct_within(invoices, parts, "invoice_id"), "invoice_id")


def _quarter(day: str) -> Column:
    return F.concat(F.year(day), F.lit("-Q"), F.quarter(day))


def quarterly_sell_through(store: Store) -> DataFrame:
    """Per medicine and quarter: closing stock, units sold, and the share of the stock that sold.

    A batch's closing stock is its latest count in the quarter. Counts and sales are each brought
    down to one row per batch and quarter before they meet, so a best-seller is no heavier than
    any other batch. Without a count the share is null; without sales the units are 0.
    """
    counts = logged(store, "count").where("entry_date IS NOT NULL AND quantity IS NOT NULL")
    latest = F.max_by("quantity", F.struct("entry_date", "entry_id")).cast("bigint")
    closing = counts.groupBy("batch_id", _quarter("entry_date").alias("quarter")).agg(latest.alias("closing_stock"))
    sold = sales_lines(store).groupBy("batch_id", _quarter("transaction_date").alias("quarter"))
    sold = sold.agg(F.sum("quantity_sold").alias("units_sold"))
    units = F.coalesce(F.sum("units_sold"), F.lit(0))
    return (
        closing.unionByName(sold, allowMissingColumns=True)
        .join(store.batches.where("medicine_id IS NOT NULL").select("batch_id", "medicine_id"), "batch_id")
        .groupBy("medicine_id", "quarter")
        .agg(F.sum("closing_stock").alias("closing_stock"), units.alias("units_sold"))
        .withColumn("sell_through_pct", percent(F.col("units_sold"), F.col("units_sold") + F.col("closing_stock")))
    )


QUARTERLY_SELL_THROUGH_SQL = r"""
WITH counted AS (
  SELECT batch_id, year(entry_date) || '-Q' || quarter(entry_date) AS quarter,
         arg_max(quantity, (entry_date, entry_id)) AS closing, NULL AS units
  FROM stock_log
  WHERE lower(regexp_replace(entry_type, '^\s+|\s+$', '', 'g')) = 'count'
    AND entry_date IS NOT NULL AND quantity IS NOT NULL
  GROUP BY 1, 2
), sold AS (
  SELECT l.batch_id, year(s.transaction_date) || '-Q' || quarter(s.transaction_date), NULL, sum(l.quantity_sold)
  FROM (SELECT DISTINCT * FROM invoice_lines) l
  JOIN (SELECT DISTINCT invoice_id, transaction_date FROM invoices WHERE transaction_date IS NOT NULL) s
    ON l.invoice_id = s.invoice_id
  GROUP BY 1, 2
)
SELECT b.medicine_id, quarter, CAST(sum(closing) AS BIGINT) AS closing_stock,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(units), 0) AS DOUBLE)
         / nullif(CAST(coalesce(sum(units), 0) + sum(closing) AS DOUBLE), 0) * 100 AS sell_through_pct
FROM (FROM counted UNION ALL FROM sold) JOIN batches b USING (batch_id)
WHERE b.medicine_id IS NOT NULL
GROUP BY 1, 2
"""


def stock_substitutes(store: Store, as_of: AsOf = None, threshold: int = 20) -> DataFrame:
    """For each medicine out of stock, the medicines on hand with the same ingredients and form.

    Unexpired stock under ``threshold`` units counts as out of stock. Ingredients are compared as
    a set, so order, repeats, case and white space do not matter. The lowest price is that of a
    batch with unexpired stock.
    """
    usable = store.batches.where(F.col("expiry_date") >= as_of_date(as_of))
    stock = usable.groupBy("medicine_id").agg(
        F.sum("stock_quantity").alias("units"),
        F.min(F.when(F.col("stock_quantity") > 0, F.col("retail_price"))).alias("lowest_price"),
    )
    ingredients = F.array_sort(F.array_distinct(ingredient_names("active_ingredient")))
    medicines = (
        store.medicines.select("medicine_id", ingredients.alias("ingredients"), _plain("dosage_form").alias("form"))
        .distinct()
        .where(F.size("ingredients") > 0)
        .join(stock, "medicine_id", "left")
        .withColumn("available_units", F.coalesce("units", F.lit(0)).cast("bigint"))
    )
    out = medicines.where(F.col("available_units") < threshold).select("medicine_id", "ingredients", "form")
    on_hand = medicines.where(F.col("available_units") >= threshold).select(
        F.col("medicine_id").alias("substitute_id"), "ingredients", "form", "available_units", "lowest_price"
    )
    return out.join(on_hand, ["ingredients", "form"]).select(
        "medicine_id", "substitute_id", "available_units", "lowest_price"
    )


STOCK_SUBSTITUTES_SQL = r"""
WITH stock AS (
  SELECT medicine_id, sum(stock_quantity) AS units,
         min(retail_price) FILTER (WHERE stock_quantity > 0) AS lowest_price
  FROM batches WHERE expiry_date >= {as_of} GROUP BY 1
), parts AS (
  SELECT medicine_id, dosage_form, regexp_replace(unnest(string_split(lower(active_ingredient), '+')), '^\s+|\s+$', '', 'g') AS part
  FROM medicines
), meds AS (
  SELECT medicine_id, lower(regexp_replace(dosage_form, '^\s+|\s+$', '', 'g')) AS form,
         list_sort(list(DISTINCT part)) AS ingredients
  FROM parts WHERE part <> '' GROUP BY 1, 2
), m AS (
  SELECT meds.*, CAST(coalesce(units, 0) AS BIGINT) AS available_units, lowest_price
  FROM meds LEFT JOIN stock USING (medicine_id)
)
SELECT a.medicine_id, b.medicine_id AS substitute_id, b.available_units, b.lowest_price
FROM m a JOIN m b ON a.ingredients = b.ingredients AND a.form = b.form
WHERE a.available_units < 20 AND b.available_units >= 20
"""


def purchase_order_proposal(store: Store, as_of: AsOf = None, days: int = 90) -> DataFrame:
    """What to order now so that stock lasts ``days`` more days at the rate of the last ``days``.

    Stock that has expired, or whose expiry is unknown, is no use. Supplier and cost are those of
    the medicine's batch made last.
    """
    start = F.date_sub(as_of_date(as_of), days).cast("timestamp_ntz")
    recent = (F.col("transaction_date") >= start) & (F.col("transaction_date") < as_of_midnight(as_of))
    sold = sales_lines(store, recent).groupBy("batch_id").agg(F.sum("quantity_sold").alias("sold"))
    usable = F.when(F.col("expiry_date") >= as_of_date(as_of), F.col("stock_quantity"))
    newest = F.max_by(F.struct("supplier_name", "wholesale_price"), F.struct("manufacture_date", "batch_id"))
    needs = (
        store.batches.join(sold, "batch_id", "left")
        .groupBy("medicine_id")
        .agg(
            F.coalesce(F.sum("sold"), F.lit(0)).alias("units_90d"),
            F.coalesce(F.sum(usable), F.lit(0)).alias("usable_stock"),
            newest.alias("newest"),
        )
    )
    order = F.col("units_90d") - F.col("usable_stock")
    value = (F.col("order_units").cast("decimal(20,0)") * F.col("unit_cost")).cast(TOTAL_MONEY)
    return (
        needs.join(store.medicines.select("medicine_id").distinct(), "medicine_id", "left_semi")
        .where(order > 0)
        .select(
            "medicine_id",
            "units_90d",
            "usable_stock",
            order.alias("order_units"),
            "newest.supplier_name",
            F.col("newest.wholesale_price").alias("unit_cost"),
        )
        .withColumn("order_value", value)
    )


PURCHASE_ORDER_PROPOSAL_SQL = """
WITH sold AS (
  SELECT l.batch_id, sum(l.quantity_sold) AS sold
  FROM (SELECT DISTINCT * FROM invoice_lines) l
  WHERE l.invoice_id IN (SELECT invoice_id FROM invoices
                         WHERE transaction_date >= CAST({as_of} - INTERVAL 90 DAY AS TIMESTAMP)
                           AND transaction_date < CAST({as_of} AS TIMESTAMP))
  GROUP BY 1
), needs AS (
  SELECT medicine_id, CAST(coalesce(sum(sold), 0) AS BIGINT) AS units_90d,
         CAST(coalesce(sum(stock_quantity) FILTER (WHERE expiry_date >= {as_of}), 0) AS BIGINT) AS usable_stock,
         first(b ORDER BY manufacture_date DESC NULLS LAST, batch_id DESC) AS newest
  FROM batches b LEFT JOIN sold USING (batch_id)
  WHERE medicine_id IN (SELECT medicine_id FROM medicines)
  GROUP BY 1
)
SELECT medicine_id, units_90d, usable_stock, units_90d - usable_stock AS order_units, newest.supplier_name,
       newest.wholesale_price AS unit_cost,
       CAST((units_90d - usable_stock) * newest.wholesale_price AS DECIMAL(38,2)) AS order_value
FROM needs WHERE units_90d > usable_stock
"""


def refill_reminders(store: Store, as_of: AsOf = None) -> DataFrame:
    """When each member is due to buy each medicine again that they bought on two days or more.

    The next purchase is expected after the mean gap between earlier ones.
    """
    bought = store.invoices.where(F.col("transaction_date") < as_of_midnight(as_of))
    bought = bought.where("member_id IS NOT NULL").select(
        "invoice_id", "member_id", F.to_date("transaction_date").alias("day")
    )
    batches = store.batches.where("medicine_id IS NOT NULL").select("batch_id", "medicine_id")
    days = (
        store.invoice_lines.select("invoice_id", "batch_id")
        .join(batches, "batch_id")
        .join(bought, "invoice_id")
        .select("member_id", "medicine_id", "day")
        .distinct()
    )
    due = F.date_add("last_purchase", F.floor("mean_gap_days").cast("int"))
    return (
        days.groupBy("member_id", "medicine_id")
        .agg(F.count("*").alias("purchases"), F.max("day").alias("last_purchase"), F.min("day").alias("first"))
        .where("purchases > 1")
        .select(
            "member_id",
            "medicine_id",
            "purchases",
            "last_purchase",
            ratio(F.date_diff("last_purchase", "first"), F.col("purchases") - 1).alias("mean_gap_days"),
        )
        .withColumn("due_date", due)
        .withColumn("days_overdue", F.date_diff(as_of_date(as_of), "due_date"))
    )


REFILL_REMINDERS_SQL = """
WITH days AS (
  SELECT DISTINCT s.member_id, b.medicine_id, CAST(s.transaction_date AS DATE) AS day
  FROM invoice_lines l JOIN invoices s USING (invoice_id) JOIN batches b USING (batch_id)
  WHERE s.member_id IS NOT NULL AND b.medicine_id IS NOT NULL AND s.transaction_date < CAST({as_of} AS TIMESTAMP)
), gaps AS (
  SELECT member_id, medicine_id, count(*) AS purchases, max(day) AS last_purchase,
         CAST(max(day) - min(day) AS DOUBLE) / (count(*) - 1) AS mean_gap_days
  FROM days GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT *, last_purchase + CAST(floor(mean_gap_days) AS INTEGER) AS due_date,
       CAST({as_of} - (last_purchase + CAST(floor(mean_gap_days) AS INTEGER)) AS INTEGER) AS days_overdue
FROM gaps
"""


def expired_sale_recall(store: Store) -> DataFrame:
    """Everyone who was sold units of a batch after it had expired, with a phone to reach them.

    Walk-in sales make one row per batch without a member.
    """
    batches = store.batches.select("batch_id", "medicine_id", "expiry_date")
    found = (
        sales_lines(store)
        .join(batches, "batch_id")
        .where(F.to_date("transaction_date") > F.col("expiry_date"))
        .groupBy("batch_id", "member_id", "medicine_id", "expiry_date")
        .agg(
            F.sum("quantity_sold").alias("units"),
            F.countDistinct("invoice_id").alias("invoices"),
            F.max("transaction_date").alias("last_sale"),
        )
    )
    phones = store.members.groupBy("member_id").agg(F.max("phone_number").alias("phone_number"))
    return found.join(phones, "member_id", "left").select(
        "batch_id", "member_id", "medicine_id", "expiry_date", "units", "invoices", "last_sale", "phone_number"
    )


EXPIRED_SALE_RECALL_SQL = """
WITH sold AS (
  SELECT l.*, s.member_id, s.transaction_date
  FROM (SELECT DISTINCT * FROM invoice_lines) l
  JOIN (SELECT DISTINCT invoice_id, member_id, transaction_date FROM invoices) s USING (invoice_id)
), phones AS (SELECT member_id, max(phone_number) AS phone_number FROM members GROUP BY 1)
SELECT batch_id, s.member_id, b.medicine_id, b.expiry_date, CAST(sum(quantity_sold) AS BIGINT) AS units,
       count(DISTINCT invoice_id) AS invoices, max(transaction_date) AS last_sale, any_value(p.phone_number) AS phone_number
FROM sold s JOIN batches b USING (batch_id) LEFT JOIN phones p ON s.member_id = p.member_id
WHERE CAST(transaction_date AS DATE) > b.expiry_date
GROUP BY 1, 2, 3, 4
"""


def supplier_lead_quality(store: Store, min_days: int = 180) -> DataFrame:
    """Share of each supplier's batches of which a delivery had under ``min_days`` of shelf life left."""
    arrived = logged(store, "delivery").groupBy("batch_id").agg(F.max("entry_date").alias("latest"))
    delivered = store.batches.join(arrived, "batch_id").where("latest IS NOT NULL AND expiry_date IS NOT NULL")
    short = F.count_if(F.date_diff("expiry_date", "latest") < min_days)
    return (
        delivered.groupBy("supplier_name")
        .agg(F.count("*").alias("delivered_batches"), short.alias("short_dated_batches"))
        .withColumn("short_dated_share", ratio(F.col("short_dated_batches"), F.col("delivered_batches")))
    )


SUPPLIER_LEAD_QUALITY_SQL = r"""
WITH arrived AS (
  SELECT batch_id, max(entry_date) AS latest FROM stock_log
  WHERE lower(regexp_replace(entry_type, '^\s+|\s+$', '', 'g')) = 'delivery' GROUP BY 1
)
SELECT supplier_name, count(*) AS delivered_batches,
       count(*) FILTER (WHERE expiry_date - latest < 180) AS short_dated_batches,
       count(*) FILTER (WHERE expiry_date - latest < 180) / CAST(count(*) AS DOUBLE) AS short_dated_share
FROM batches JOIN arrived USING (batch_id) WHERE latest IS NOT NULL AND expiry_date IS NOT NULL
GROUP BY 1
"""


def monthly_waste(store: Store) -> DataFrame:
    """Stock that expired unsold, per month of expiry and category, and its share of the cost delivered.

    What a batch wasted is its first count after it expired; batches never counted after that
    are left out. Nulls are skipped, and a sum without values is 0.
    """
    whole = "entry_date IS NOT NULL AND quantity IS NOT NULL"
    batches = store.batches.where("expiry_date IS NOT NULL")
    first = F.min_by("quantity", F.struct("entry_date", -F.col("entry_id")))
    wasted = (
        logged(store, "count")
        .where(whole)
        .join(batches.select("batch_id", "expiry_date"), "batch_id")
        .where("entry_date > expiry_date")
        .groupBy("batch_id")
        .agg(F.greatest(first, F.lit(0)).cast("bigint").alias("wasted"))
    )
    delivered = logged(store, "delivery").where(whole).distinct().groupBy("batch_id")
    delivered = delivered.agg(F.sum("quantity").alias("delivered"))

    def cost(units: str) -> Column:
        value = F.col(units).cast("decimal(20,0)") * F.col("wholesale_price")
        return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_MONEY)

    return (
        batches.join(wasted, "batch_id")
        .join(delivered, "batch_id", "left")
        .join(store.medicines.select("medicine_id", "category").distinct(), "medicine_id", "left")
        .groupBy(F.date_format("expiry_date", "yyyy-MM").alias("month"), "category")
        .agg(
            F.count("*").alias("expired_batches"),
            F.sum("wasted").alias("wasted_units"),
            cost("wasted").alias("waste_cost"),
            cost("delivered").alias("delivered_cost"),
        )
        .withColumn("waste_pct", percent(F.col("waste_cost"), F.col("delivered_cost")))
    )


MONTHLY_WASTE_SQL = r"""
WITH log AS (
  SELECT DISTINCT *, lower(regexp_replace(entry_type, '^\s+|\s+$', '', 'g')) AS kind FROM stock_log
  WHERE entry_date IS NOT NULL AND quantity IS NOT NULL
), wasted AS (
  SELECT batch_id, greatest(first(quantity ORDER BY entry_date, entry_id DESC), 0) AS wasted
  FROM log JOIN batches USING (batch_id) WHERE kind = 'count' AND entry_date > expiry_date GROUP BY 1
), delivered AS (SELECT batch_id, sum(quantity) AS delivered FROM log WHERE kind = 'delivery' GROUP BY 1)
SELECT strftime(expiry_date, '%Y-%m') AS month, category, count(*) AS expired_batches,
       CAST(sum(wasted) AS BIGINT) AS wasted_units,
       CAST(coalesce(sum(wasted * wholesale_price), 0) AS DECIMAL(38,2)) AS waste_cost,
       CAST(coalesce(sum(delivered * wholesale_price), 0) AS DECIMAL(38,2)) AS delivered_cost,
       CAST(coalesce(sum(wasted * wholesale_price), 0) AS DOUBLE)
         / nullif(CAST(coalesce(sum(delivered * wholesale_price), 0) AS DOUBLE), 0) * 100 AS waste_pct
FROM batches JOIN wasted USING (batch_id) LEFT JOIN delivered USING (batch_id)
LEFT JOIN (SELECT DISTINCT medicine_id, category FROM medicines) USING (medicine_id)
GROUP BY 1, 2
"""
