"""Where stock was lost: units that vanished between counts, and batches passed over until they expired.

Rows repeated verbatim count once here; lines that share a line_id but differ count each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apothecary.functions.measures import TOTAL_MONEY
from apothecary.plans.stock import logged, sales_lines
from apothecary.sources.store import Store


def _value(units: str) -> Column:
    return (F.col(units).cast("decimal(20,0)") * F.col("wholesale_price")).cast(TOTAL_MONEY)


def _units_by_day(store: Store) -> DataFrame:
    """Units sold per batch and calendar day, which keeps a best-seller as small as any batch."""
    day = F.to_date("transaction_date").alias("day")
    return sales_lines(store).groupBy("batch_id", day).agg(F.sum("quantity_sold").alias("sold"))


def stock_shrinkage(store: Store) -> DataFrame:
    """Per batch and shelf count, the units missing against the count before it.

    Missing is what the last count and the deliveries since would leave after sales, less what
    was counted; it is negative if more was found. The first count of a batch starts from 0. Of
    several counts of a day the latest entry stands. Deliveries and sales on the day of a count
    belong to that count.
    """
    whole = "entry_date IS NOT NULL AND quantity IS NOT NULL AND batch_id IS NOT NULL"
    day = F.col("entry_date").alias("day")
    counts = logged(store, "count").where(whole).groupBy("batch_id", day)
    counts = counts.agg(F.max_by("quantity", "entry_id").cast("bigint").alias("counted_units"))
    received = logged(store, "delivery").where(whole).distinct().groupBy("batch_id", day)
    received = received.agg(F.sum("quantity").alias("received"))
    moves = counts.unionByName(received, allowMissingColumns=True)
    moves = moves.unionByName(_units_by_day(store), allowMissingColumns=True)

    by_day = Window.partitionBy("batch_id").orderBy("day")
    up_to_day = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def so_far(units: str) -> Column:
        return F.coalesce(F.sum(units).over(up_to_day), F.lit(0))

    def since_last(total: str) -> Column:
        return F.col(total) - F.lag(total, 1, 0).over(by_day)

    counted = (
        moves.select("batch_id", "day", "counted_units", so_far("received").alias("in"), so_far("sold").alias("out"))
        .where("counted_units IS NOT NULL")
        .select(
            "batch_id",
            F.col("day").alias("count_date"),
            F.lag("day").over(by_day).alias("previous_date"),
            F.lag("counted_units", 1, 0).over(by_day).alias("opening_units"),
            since_last("in").alias("received"),
            since_last("out").alias("sold"),
            "counted_units",
        )
    )
    missing = F.col("opening_units") + F.col("received") - F.col("sold") - F.col("counted_units")
    return (
        counted.withColumn("missing_units", missing)
        .join(store.batches.select("batch_id", "wholesale_price"), "batch_id", "left")
        .withColumn("missing_value", _value("missing_units"))
        .drop("wholesale_price")
    )


STOCK_SHRINKAGE_SQL = r"""
WITH log AS (
  SELECT DISTINCT *, lower(regexp_replace(entry_type, '^\s+|\s+$', '', 'g')) AS kind FROM stock_log
  WHERE entry_date IS NOT NULL AND quantity IS NOT NULL AND batch_id IS NOT NULL
), counts AS (
  SELECT batch_id, entry_date AS count_date, arg_max(quantity, entry_id) AS counted
  FROM log WHERE kind = 'count' GROUP BY 1, 2
), spans AS (
  SELECT *, lag(count_date) OVER w AS previous_date, coalesce(lag(counted) OVER w, 0) AS opening
  FROM counts WINDOW w AS (PARTITION BY batch_id ORDER BY count_date)
), received AS (
  SELECT s.batch_id, s.count_date, sum(d.quantity) AS received
  FROM spans s JOIN log d ON d.batch_id = s.batch_id AND d.kind = 'delivery' AND d.entry_date <= s.count_date
    AND (s.previous_date IS NULL OR d.entry_date > s.previous_date)
  GROUP BY 1, 2
), sales AS (
  SELECT l.batch_id, CAST(i.transaction_date AS DATE) AS day, sum(l.quantity_sold) AS units
  FROM (SELECT DISTINCT * FROM invoice_lines) l
  JOIN (SELECT DISTINCT invoice_id, transaction_date FROM invoices) i USING (invoice_id) GROUP BY 1, 2
), sold AS (
  SELECT s.batch_id, s.count_date, sum(d.units) AS sold
  FROM spans s JOIN sales d ON d.batch_id = s.batch_id AND d.day <= s.count_date
    AND (s.previous_date IS NULL OR d.day > s.previous_date)
  GROUP BY 1, 2
), missed AS (
  SELECT batch_id, count_date, previous_date, opening, coalesce(received, 0) AS received, coalesce(sold, 0) AS sold, counted
  FROM spans LEFT JOIN received USING (batch_id, count_date) LEFT JOIN sold USING (batch_id, count_date)
)
SELECT batch_id, count_date, previous_date, CAST(opening AS BIGINT) AS opening_units, CAST(received AS BIGINT) AS received,
       CAST(sold AS BIGINT) AS sold, CAST(counted AS BIGINT) AS counted_units,
       CAST(opening + received - sold - counted AS BIGINT) AS missing_units,
       CAST((opening + received - sold - counted) * wholesale_price AS DECIMAL(38,2)) AS missing_value
FROM missed LEFT JOIN batches USING (batch_id)
"""


def _units_passed_over(sold: pa.Table, spans: pa.Table) -> pa.Table:
    """The spans of one medicine with ``passed_over_units``: units sold in them that expire after their end.

    Spans are taken from the latest end to the earliest. Sales that expire later are added up by
    day on the way, so each sale is added once, and a span sums the days that it covers.
    """

    def column(table: pa.Table, name: str) -> np.ndarray:
        return table[name].cast(pa.int64()).to_numpy()

    sold, spans = (table.sort_by([("expiry", "descending")]) for table in (sold, spans))
    units, last = column(sold, "sold"), column(spans, "expiry")
    days, place = np.unique(column(sold, "day"), return_inverse=True)
    later = np.searchsorted(-column(sold, "expiry"), -last, side="left")
    begin, end = np.searchsorted(days, column(spans, "first")), np.searchsorted(days, last, side="right")
    by_day, passed, added = np.zeros(len(days), np.int64), np.zeros(len(last), np.int64), 0
    for k, upto in enumerate(later):
        np.add.at(by_day, place[added:upto], units[added:upto])
        passed[k], added = by_day[begin[k] : end[k]].sum(), upto
    return spans.append_column("passed_over_units", pa.array(passed))


def _sold_later_expiring(sold: DataFrame, spans: DataFrame) -> DataFrame:
    """Adds ``passed_over_units`` to spans of days: units sold in them that expire after their end.

    ``sold`` has one row per medicine, expiry date and day, so what a medicine can bring to its
    group is bounded by the calendar, not by its sales. ``spans`` has different rows of medicine,
    first_day and expiry_date, the last day.
    """
    sold = sold.select("medicine_id", F.unix_date("expiry_date").alias("expiry"), F.unix_date("day").alias("day"), "sold")
    first, expiry = F.unix_date("first_day").alias("first"), F.unix_date("expiry_date").alias("expiry")
    spans = spans.select(F.col("medicine_id").alias("medicine"), first, expiry)
    found = (
        sold.groupBy("medicine_id")
        .cogroup(spans.groupBy("medicine"))
        .applyInArrow(_units_passed_over, "medicine string, first int, expiry int, passed_over_units bigint")
    )
    return found.select(
        F.col("medicine").alias("medicine_id"),
        F.date_from_unix_date("first").alias("first_day"),
        F.date_from_unix_date("expiry").alias("expiry_date"),
        "passed_over_units",
    )


def passed_over_batches(store: Store) -> DataFrame:
    """Batches with stock left although later-expiring units of the same medicine were sold.

    Only sales between a batch's first delivery and its expiry count, both days included. What
    could have been avoided is the stock left, or the units sold instead if those are fewer.
    """
    batches = store.batches.where("medicine_id IS NOT NULL AND expiry_date IS NOT NULL")
    first = logged(store, "delivery").where("entry_date IS NOT NULL").groupBy("batch_id")
    shelved = (
        batches.where("stock_quantity > 0")
        .join(first.agg(F.min("entry_date").alias("first_day")), "batch_id")
        .where("first_day <= expiry_date")
    )
    sold = _units_by_day(store).where("sold IS NOT NULL").join(batches, "batch_id")
    sold = sold.groupBy("medicine_id", "expiry_date", "day").agg(F.sum("sold").alias("sold"))
    span = ["medicine_id", "first_day", "expiry_date"]
    return (
        shelved.join(_sold_later_expiring(sold, shelved.select(*span).distinct()), span)
        .where("passed_over_units > 0")
        .withColumn("avoidable_units", F.least(F.col("stock_quantity").cast("bigint"), "passed_over_units"))
        .select(
            "batch_id",
            "medicine_id",
            "expiry_date",
            "passed_over_units",
            "avoidable_units",
            _value("avoidable_units").alias("avoidable_value"),
        )
    )


PASSED_OVER_BATCHES_SQL = r"""
WITH arrived AS (
  SELECT batch_id, min(entry_date) AS first_day FROM stock_log
  WHERE lower(regexp_replace(entry_type, '^\s+|\s+$', '', 'g')) = 'delivery' GROUP BY 1
), sales AS (
  SELECT b.medicine_id, b.expiry_date, CAST(i.transaction_date AS DATE) AS day, sum(l.quantity_sold) AS units
  FROM (SELECT DISTINCT * FROM invoice_lines) l
  JOIN (SELECT DISTINCT invoice_id, transaction_date FROM invoices) i USING (invoice_id)
  JOIN batches b USING (batch_id) GROUP BY 1, 2, 3
), passed AS (
  SELECT b.batch_id, b.medicine_id, b.expiry_date, b.stock_quantity, b.wholesale_price, sum(s.units) AS units
  FROM batches b JOIN arrived USING (batch_id)
  JOIN sales s ON s.medicine_id = b.medicine_id AND s.expiry_date > b.expiry_date
    AND s.day BETWEEN first_day AND b.expiry_date
  WHERE b.stock_quantity > 0 GROUP BY ALL
)
SELECT batch_id, medicine_id, expiry_date, CAST(units AS BIGINT) AS passed_over_units,
       CAST(least(stock_quantity, units) AS BIGINT) AS avoidable_units,
       CAST(least(stock_quantity, units) * wholesale_price AS DECIMAL(38,2)) AS avoidable_value
FROM passed WHERE units > 0
"""
