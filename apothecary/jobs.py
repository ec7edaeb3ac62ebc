"""Runnable jobs: each takes a Spark session and a folder of the five tables.

A job loads ``{folder}/{table}.parquet`` into a :class:`Store` and runs one
analysis with its standard parameters. Date-relative analyses run as of the
day after the last recorded sale (:func:`report_date`), so a report over an
exported history describes the shop at the end of that history.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.operators import baskets, integrity, sketches
from apothecary.plans import inventory, losses, marketing, members, models, operations, outreach, sales, stock
from apothecary.sources.store import Store, conform, scan_table, table_row_counts
from apothecary.sources.schema import TABLE_NAMES

# Lifetime spend above which a lapsed member is worth a win-back call.
WIN_BACK_MIN_SPEND = Decimal("10000.00")


def open_store(spark: SparkSession, folder: str) -> Store:
    return Store.from_folder(spark, folder)


def report_date(store: Store) -> dt.date:
    """The day after the latest sale time in the invoices (today if there is none)."""
    last = store.invoices.agg(F.max("transaction_date").alias("t")).first()["t"]
    if last is None:
        return dt.date.today()
    return last.date() + dt.timedelta(days=1)


def _dated(spark: SparkSession, folder: str) -> tuple[Store, dt.date]:
    store = open_store(spark, folder)
    return store, report_date(store)


# Inventory


def expiry_alert(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return inventory.expiry_alert(store, as_of)


def expiry_loss(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return inventory.expiry_loss(store, as_of)


def supplier_shelf_life(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.supplier_shelf_life(open_store(spark, folder))


def low_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.low_stock(open_store(spark, folder))


def low_stock_unexpired(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return inventory.low_stock_unexpired(store, as_of)


def dead_stock(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return inventory.dead_stock(store, as_of)


def markup_violations(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.markup_violations(open_store(spark, folder))


def reorder_priority(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.reorder_priority(open_store(spark, folder))


def batch_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.batch_sell_through(open_store(spark, folder))


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return inventory.days_of_cover(store, as_of)


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return inventory.supplier_scorecard(store, as_of)


def expiry_writeoff_forecast(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return inventory.expiry_writeoff_forecast(store, as_of)


# Stock over time and orders


def quarterly_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    return stock.quarterly_sell_through(open_store(spark, folder))


def stock_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return stock.stock_substitutes(store, as_of)


def purchase_order_proposal(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return stock.purchase_order_proposal(store, as_of)


def refill_reminders(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return stock.refill_reminders(store, as_of)


def expired_sale_recall(spark: SparkSession, folder: str) -> DataFrame:
    return stock.expired_sale_recall(open_store(spark, folder))


def supplier_lead_quality(spark: SparkSession, folder: str) -> DataFrame:
    return stock.supplier_lead_quality(open_store(spark, folder))


def monthly_waste(spark: SparkSession, folder: str) -> DataFrame:
    return stock.monthly_waste(open_store(spark, folder))


def stock_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    return losses.stock_shrinkage(open_store(spark, folder))


def passed_over_batches(spark: SparkSession, folder: str) -> DataFrame:
    return losses.passed_over_batches(open_store(spark, folder))


def duplicate_therapy_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return outreach.duplicate_therapy_alerts(open_store(spark, folder))


def member_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return outreach.member_contacts(open_store(spark, folder))


# Sales


def monthly_gross_profit(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_gross_profit(open_store(spark, folder))


def top_profitable_medicines(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_profitable_medicines(open_store(spark, folder))


def prescription_vs_otc(spark: SparkSession, folder: str) -> DataFrame:
    return sales.prescription_vs_otc(open_store(spark, folder))


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_margin(open_store(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue_growth(open_store(spark, folder))


def above_average_days(spark: SparkSession, folder: str) -> DataFrame:
    return sales.above_average_days(open_store(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_method_mix(open_store(spark, folder))


def manufacturer_roi(spark: SparkSession, folder: str) -> DataFrame:
    return sales.manufacturer_roi(open_store(spark, folder))


def manufacturer_roi_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return sales.manufacturer_roi_ratio(open_store(spark, folder))


def daily_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_category_revenue(open_store(spark, folder))


def invoice_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return sales.invoice_line_reconciliation(open_store(spark, folder))


# Members


def vip_members(spark: SparkSession, folder: str) -> DataFrame:
    return members.vip_members(open_store(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return members.churn_risk(store, as_of)


def churn_risk_min_spend(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return members.churn_risk_min_spend(store, WIN_BACK_MIN_SPEND, as_of)


def loyalty_liability(spark: SparkSession, folder: str) -> DataFrame:
    return members.loyalty_liability(open_store(spark, folder))


def cohort_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return members.cohort_order_value(open_store(spark, folder))


def recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    return members.recency_rank(open_store(spark, folder))


def single_visit_members(spark: SparkSession, folder: str) -> DataFrame:
    return members.single_visit_members(open_store(spark, folder))


def pareto_members(spark: SparkSession, folder: str) -> DataFrame:
    return members.pareto_members(open_store(spark, folder))


def first_vs_repeat_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return members.first_vs_repeat_revenue(open_store(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return members.rfm_scores(store, as_of)


def member_summary(spark: SparkSession, folder: str) -> DataFrame:
    return members.member_summary(open_store(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return members.cohort_retention(open_store(spark, folder))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return members.repeat_purchase_interval(open_store(spark, folder))


def monthly_active_members(spark: SparkSession, folder: str) -> DataFrame:
    return members.monthly_active_members(open_store(spark, folder))


# Operations


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return operations.peak_hours(open_store(spark, folder))


def cashier_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return operations.cashier_efficiency(open_store(spark, folder))


def busiest_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    return operations.busiest_weekdays(open_store(spark, folder))


def average_basket_size(spark: SparkSession, folder: str) -> DataFrame:
    return operations.average_basket_size(open_store(spark, folder))


def discounted_sales(spark: SparkSession, folder: str) -> DataFrame:
    return operations.discounted_sales(open_store(spark, folder))


def cashier_discount_audit(spark: SparkSession, folder: str) -> DataFrame:
    return operations.cashier_discount_audit(open_store(spark, folder))


def basket_distinct_medicines(spark: SparkSession, folder: str) -> DataFrame:
    return operations.basket_distinct_medicines(open_store(spark, folder))


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return operations.weekday_hour_heatmap(open_store(spark, folder))


# Marketing and basket mining


def market_basket(spark: SparkSession, folder: str) -> DataFrame:
    return marketing.market_basket(open_store(spark, folder))


def expiry_campaign(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return marketing.expiry_campaign(store, as_of)


def expiry_campaign_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return marketing.expiry_campaign_on_hand(store, as_of)


def product_pairs_unordered(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pairs_unordered(open_store(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_itemsets(open_store(spark, folder))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.association_rules(open_store(spark, folder))


# Loading, inspection and integrity


def load_store(spark: SparkSession, folder: str) -> DataFrame:
    return table_row_counts(open_store(spark, folder))


def scan_medicines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(open_store(spark, folder), "medicines")


def scan_batches(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(open_store(spark, folder), "batches")


def scan_members(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(open_store(spark, folder), "members")


def scan_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(open_store(spark, folder), "invoices")


def scan_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(open_store(spark, folder), "invoice_lines")


def conform_members(spark: SparkSession, folder: str) -> DataFrame:
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/members.parquet"), "members")


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.primary_key_violations(open_store(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.foreign_key_violations(open_store(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.not_null_violations(open_store(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    raw = {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in TABLE_NAMES}
    return integrity.domain_violations(raw)


# Approximate summaries


def approx_distinct_members_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_members_monthly(open_store(spark, folder))


def approx_invoice_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_invoice_value_quantiles(open_store(spark, folder))


def approx_distinct_buyers_per_medicine(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_buyers_per_medicine(open_store(spark, folder))


# Learned analyses

# The churn and demand jobs score as of the start of a held-out span at the
# end of the history, so each run can be checked against what happened next.
CHURN_HOLDOUT_DAYS = 90
DEMAND_HOLDOUT_DAYS = 30
SPEND_HOLDOUT_DAYS = 365


def member_segments(spark: SparkSession, folder: str) -> DataFrame:
    store, as_of = _dated(spark, folder)
    return models.member_segments(store, as_of)


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    store, end = _dated(spark, folder)
    return models.churn_prediction(store, end - dt.timedelta(days=CHURN_HOLDOUT_DAYS), CHURN_HOLDOUT_DAYS)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    store, end = _dated(spark, folder)
    return models.demand_forecast(store, end - dt.timedelta(days=DEMAND_HOLDOUT_DAYS), DEMAND_HOLDOUT_DAYS)


def lifetime_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    store, end = _dated(spark, folder)
    return models.lifetime_value_forecast(store, end - dt.timedelta(days=SPEND_HOLDOUT_DAYS), SPEND_HOLDOUT_DAYS)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations(open_store(spark, folder))


__all__ = [name for name in dir() if not name.startswith("_")]
