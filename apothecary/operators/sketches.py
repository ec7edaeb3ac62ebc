"""Cheap approximate counts and quantiles for dashboards.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) summaries are built per partition and merged, so
memory per group stays fixed however many rows a group holds: a month or a
best-selling medicine never has to be materialised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecary.functions.measures import month_label
from apothecary.sources.store import Store

# Relative standard deviation of the distinct-count sketch (1%, so a 5% error
# bound is five standard deviations away).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members_monthly(store: Store, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct buying members and exact invoice count per month ('yyyy-MM')."""
    return (
        store.invoices.filter(F.col("transaction_date").isNotNull() & F.col("member_id").isNotNull())
        .groupBy(month_label().alias("month"))
        .agg(
            F.approx_count_distinct("member_id", rsd).cast("double").alias("approx_members"),
            F.count(F.lit(1)).alias("invoices"),
        )
    )


def approx_invoice_value_quantiles(store: Store, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice value per month.

    Each reported value is an actual invoice amount of that month whose rank
    is within n / ``accuracy`` of the exact rank.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        store.invoices.filter(F.col("transaction_date").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy(month_label().alias("month"))
        .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
        .select(
            "month",
            "invoices",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def approx_distinct_buyers_per_medicine(store: Store, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct members who ever bought each medicine, with the exact line count.

    Walk-in invoices are left out; lines join invoices and batches (inner).
    """
    buyers = store.invoices.filter(F.col("member_id").isNotNull()).select("invoice_id", "member_id")
    return (
        store.invoice_lines.select("invoice_id", "batch_id")
        .join(buyers, "invoice_id", "inner")
        .join(store.batches.select("batch_id", "medicine_id"), "batch_id", "inner")
        .groupBy("medicine_id")
        .agg(
            F.approx_count_distinct("member_id", rsd).cast("double").alias("approx_buyers"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
