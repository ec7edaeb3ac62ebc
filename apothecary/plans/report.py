"""The daily report: all thirty classic analyses for one as-of date, each saved to its own folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecary.plans import inventory, marketing, members, operations, sales
from apothecary.sources.store import Store

AsOf = dt.date | str | None

#: Analyses that run side by side, so that the last tasks of one leave no cores idle.
AT_ONCE = 4


def classic_analyses(as_of: AsOf) -> dict[str, Callable[[Store], DataFrame]]:
    """The thirty analyses with their standard parameters, in report order."""
    return {
        "expiry_alert": lambda s: inventory.expiry_alert(s, as_of),
        "expiry_loss": lambda s: inventory.expiry_loss(s, as_of),
        "supplier_shelf_life": inventory.supplier_shelf_life,
        "low_stock": inventory.low_stock,
        "dead_stock": lambda s: inventory.dead_stock(s, as_of),
        "markup_violations": inventory.markup_violations,
        "monthly_gross_profit": sales.monthly_gross_profit,
        "top_profitable_medicines": sales.top_profitable_medicines,
        "prescription_vs_otc": sales.prescription_vs_otc,
        "category_margin": sales.category_margin,
        "monthly_revenue_growth": sales.monthly_revenue_growth,
        "above_average_days": sales.above_average_days,
        "payment_method_mix": sales.payment_method_mix,
        "vip_members": members.vip_members,
        "churn_risk": lambda s: members.churn_risk(s, as_of),
        "loyalty_liability": members.loyalty_liability,
        "cohort_order_value": members.cohort_order_value,
        "recency_rank": members.recency_rank,
        "single_visit_members": members.single_visit_members,
        "pareto_members": members.pareto_members,
        "peak_hours": operations.peak_hours,
        "cashier_efficiency": operations.cashier_efficiency,
        "busiest_weekdays": operations.busiest_weekdays,
        "average_basket_size": operations.average_basket_size,
        "discounted_sales": operations.discounted_sales,
        "market_basket": marketing.market_basket,
        "expiry_campaign": lambda s: marketing.expiry_campaign(s, as_of),
        "manufacturer_roi": sales.manufacturer_roi,
        "first_vs_repeat_revenue": members.first_vs_repeat_revenue,
        "reorder_priority": inventory.reorder_priority,
    }


def daily_report_run(store: Store, as_of: AsOf, out_dir: str) -> DataFrame:
    """Runs every classic analysis as of ``as_of`` and writes each to ``{out_dir}/{name}``.

    Each result is written as Parquet in overwrite mode, so rerunning a day
    replaces that day's folders. ``AT_ONCE`` analyses run at a time. Returns one row per
    analysis with its folder and the number of rows written (read back from the files).
    """
    spark = store.spark
    root = out_dir.rstrip("/")

    def save(name: str, analysis: Callable[[Store], DataFrame]) -> tuple[str, str]:
        path = f"{root}/{name}"
        analysis(store).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(save), *item) for item in classic_analyses(as_of).items()]
        written = [done.result() for done in running]
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("analysis"), F.lit(path).alias("path"), "rows"
        )
        for name, path in written
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)
