"""Stock analyses worked out by hand on small made-up tables with ties, nulls and repeats."""

import datetime as dt
from decimal import Decimal as D

from apothecary.plans import stock
from tests.fixtures import T, make_store

DAY = dt.date


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def batch(batch_id, medicine_id, units=10, cost="2.00", price="3.00", made=None, expiry=DAY(2030, 1, 1), supplier="S"):
    return (batch_id, medicine_id, supplier, units, cost and D(cost), price and D(price), made, expiry)


def line(line_id, invoice_id, batch_id, units):
    return (line_id, invoice_id, batch_id, units, D("3.00"), D("3.00"))


def sale(invoice_id, day, member_id=None):
    return (invoice_id, member_id, day and T(day.year, day.month, day.day, 23, 59), D("3.00"), None, None)


def test_quarterly_sell_through_with_ties_gaps_and_nulls(spark):
    log = [
        (1, "B1", DAY(2024, 3, 31), " Count", 50),
        (2, "B1", DAY(2024, 3, 31), "COUNT\t", 30),  # the later entry of one day counts
        (2, "B1", DAY(2024, 3, 31), "COUNT\t", 30),
        (3, "B1", DAY(2024, 3, 31), "count", None),
        (4, "B2", DAY(2024, 1, 5), "count", 10),
        (5, "B1", DAY(2024, 4, 1), "delivery", 99),
        (6, "B3", DAY(2024, 7, 1), "count", 0),
        (7, "BX", DAY(2024, 7, 1), "count", 5),
        (8, "B1", None, "count", 5),
    ]
    lines = [line("L1", "V1", "B1", 10), line("L1", "V1", "B1", 10), line("L1", "V1", "B1", 5), line("L2", "V2", "B1", 7)]
    lines += [line("L3", "V3", "B1", 9), line("L4", "V1", "B3", None), line("L5", "VX", "B1", 1)]
    invoices = [sale("V1", DAY(2024, 3, 31)), sale("V1", DAY(2024, 3, 31)), sale("V2", DAY(2024, 4, 1)), sale("V3", None)]
    store = make_store(
        spark, batches=[batch("B1", "M1"), batch("B2", "M1"), batch("B3", "M2"), batch("B4", None)],
        invoices=invoices, invoice_lines=lines, stock_log=log,
    )
    assert rows(stock.quarterly_sell_through(store)) == {
        ("M1", "2024-Q1", 40, 15, 15 / 55 * 100),
        ("M1", "2024-Q2", None, 7, None),
        ("M2", "2024-Q1", None, 0, None),
        ("M2", "2024-Q3", 0, 0, None),
    }


def test_substitutes_share_ingredients_in_any_order_case_and_number(spark):
    def medicine(medicine_id, ingredients, form=" Oral"):
        return (medicine_id, "brand", ingredients, None, None, form, None)

    medicines = [
        medicine("M1", "Alpha + beta"),
        medicine("M2", " BETA+alpha+ Beta + ", "oral "),
        medicine("M2", " BETA+alpha+ Beta + ", "oral "),
        medicine("M3", "alpha"),
        medicine("M4", "beta + alpha", "topical"),
        medicine("M5", " + ", "oral"),
        medicine("M6", "alpha+beta", None),
        medicine("M7", "beta + alpha"),
    ]
    batches = [batch("B1", "M1", 19), batch("B2", "M2", 15, price="9.00"), batch("B3", "M2", 5, price="4.00")]
    batches += [batch("B4", "M2", 0, price="1.00"), batch("B5", "M1", 500, expiry=DAY(2024, 12, 31))]
    batches += [batch(f"C{m}", f"M{m}", 99, price=None) for m in (3, 4, 5, 6)]
    store = make_store(spark, medicines=medicines, batches=batches)
    assert rows(stock.stock_substitutes(store, "2025-01-01")) == {
        ("M1", "M2", 20, D("4.00")),
        ("M7", "M2", 20, D("4.00")),
    }


def test_orders_cover_recent_sales_from_the_newest_supplier(spark):
    batches = [
        batch("B1", "M1", 3, supplier="old", made=DAY(2023, 1, 1)),
        batch("B2", "M1", 100, None, supplier=None, made=DAY(2024, 1, 1), expiry=DAY(2024, 12, 31)),
        batch("B3", "M2", -4, "1.50", made=None),
        batch("B4", "MX", -9),
    ]
    invoices = [sale("V1", DAY(2024, 10, 3)), sale("V2", DAY(2024, 10, 2)), sale("V3", DAY(2025, 1, 1))]
    lines = [line("L1", "V1", "B1", 8), line("L2", "V2", "B1", 50), line("L3", "V3", "B1", 50)]
    medicines = [(m, None, None, None, None, None, None) for m in ("M1", "M2", "M2", "M3")]
    store = make_store(spark, medicines=medicines, batches=batches, invoices=invoices, invoice_lines=lines)
    assert rows(stock.purchase_order_proposal(store, "2025-01-01")) == {
        ("M1", 8, 3, 5, None, None, None),
        ("M2", 0, -4, 4, "S", D("1.50"), D("6.00")),
    }


def test_refills_recalls_and_short_dated_deliveries(spark):
    days = [DAY(2024, 1, 1), DAY(2024, 1, 4), DAY(2024, 1, 4), DAY(2024, 1, 8)]
    invoices = [sale(f"V{k}", day, "C1") for k, day in enumerate(days)] + [sale("W", DAY(2024, 1, 8))]
    lines = [line(f"L{k}", f"V{k}", "B1" if k < 2 else "B2", k) for k in range(4)] + [line("LW", "W", "B2", None)]
    batches = [batch("B1", "M1", supplier="A"), batch("B2", "M1", expiry=DAY(2024, 1, 4), supplier="A"), batch("B3", "M1")]
    log = [
        (1, "B1", DAY(2029, 7, 5), "Delivery ", 1),  # exactly 180 days before it expires
        (2, "B2", DAY(2022, 1, 1), "delivery", 1),
        (3, "B2", DAY(2024, 2, 1), "delivery", None),
        (4, "B3", None, "delivery", 5),
    ]
    members = [("C1", None, None, None, 1), ("C1", None, "555", None, 2)]
    store = make_store(spark, batches=batches, members=members, invoices=invoices, invoice_lines=lines, stock_log=log)
    assert rows(stock.refill_reminders(store, "2024-01-20")) == {
        ("C1", "M1", 3, DAY(2024, 1, 8), 3.5, DAY(2024, 1, 11), 9)
    }
    late = T(2024, 1, 8, 23, 59)
    assert rows(stock.expired_sale_recall(store)) == {
        ("B2", "C1", "M1", DAY(2024, 1, 4), 3, 1, late, "555"),
        ("B2", None, "M1", DAY(2024, 1, 4), None, 1, late, None),
    }
    assert rows(stock.supplier_lead_quality(store)) == {("A", 2, 1, 0.5)}


def test_waste_is_the_first_count_after_expiry(spark):
    june = {"expiry": DAY(2024, 6, 15)}
    batches = [batch("B1", "M1", **june), batch("B2", "M1", cost=None, **june), batch("B3", "MX", **june), batch("B4", "M1", **june)]
    log = [
        (1, "B1", DAY(2024, 1, 1), "delivery", 20),
        (1, "B1", DAY(2024, 1, 1), "delivery", 20),
        (2, "B1", DAY(2024, 6, 15), "count", 9),
        (3, "B1", DAY(2024, 6, 30), "count", 4),
        (4, "B1", DAY(2024, 6, 30), "count", 5),
        (5, "B1", DAY(2024, 9, 30), "count", 1),
        (6, "B2", DAY(2024, 6, 30), "count", 7),
        (7, "B3", DAY(2024, 6, 30), "count", -2),
    ]
    store = make_store(spark, medicines=[("M1", None, None, "Tablet", None, None, None)] * 2, batches=batches, stock_log=log)
    assert rows(stock.monthly_waste(store)) == {
        ("2024-06", "Tablet", 2, 12, D("10.00"), D("40.00"), 25.0),
        ("2024-06", None, 1, 0, D("0.00"), D("0.00"), None),
    }
