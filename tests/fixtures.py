"""Small hand-built stores: every row is made up for the tests, with odd values on purpose."""

import datetime as dt
from decimal import Decimal as D

from apothecary.sources.schema import STOCK_LOG, TABLES
from apothecary.sources.store import Store

T = dt.datetime


def make_store(spark, medicines=(), batches=(), members=(), invoices=(), invoice_lines=(), stock_log=()) -> Store:
    rows = {
        "medicines": medicines,
        "batches": batches,
        "members": members,
        "invoices": invoices,
        "invoice_lines": invoice_lines,
    }
    tables = {n: spark.createDataFrame(list(r), TABLES[n].schema) for n, r in rows.items()}
    return Store(**tables, stock_log=spark.createDataFrame(list(stock_log), STOCK_LOG.schema))


def edge_store(spark) -> Store:
    """A made-up pharmacy with boundary dates, ties, nulls, copies and a walk-in."""
    medicines = [
        ("M1", "Alpha 10", "a", "Tablet", "Acme", "oral", "0"),
        ("M2", "Beta 5", "b", "Syrup", "acme ", "oral", "1"),
        ("M3", "Alpha 10", "c", "Tablet", "Bolt", "oral", " No "),
        ("M3", "Alpha 10", "c", "Tablet", "Bolt", "oral", " No "),
        ("M4", None, None, None, None, None, None),
    ]
    batches = [
        ("B1", "M1", "S1", 10, D("10.00"), D("11.00"), dt.date(2024, 1, 1), dt.date(2025, 1, 1)),
        ("B2", "M1", "S1", 0, D("10.00"), D("10.99"), dt.date(2024, 1, 1), dt.date(2025, 4, 1)),
        ("B3", "M2", "S2", 200, D("0.00"), D("5.00"), None, dt.date(2025, 4, 2)),
        ("B4", "M3", "S2", -5, D("8.00"), D("7.00"), dt.date(2025, 1, 1), dt.date(2024, 12, 31)),
        ("B5", None, None, 150, D("1.00"), D("2.00"), dt.date(2023, 1, 1), None),
        ("B6", "MX", "S3", None, None, None, None, dt.date(2025, 3, 1)),
    ]
    members = [
        ("C1", "Ann", "555", dt.date(2023, 5, 1), 60),
        ("C2", "Bob", None, dt.date(2024, 2, 1), 51),
        ("C2", "Bob", None, dt.date(2024, 2, 1), 10),
        ("C3", None, "777", None, None),
    ]
    invoices = [
        ("V1", "C1", T(2024, 12, 30, 9, 0), D("100.00"), "Cash", "K1"),
        ("V2", "C1", T(2024, 12, 30, 9, 0), D("50.00"), "cash", "K1"),
        ("V3", "C2", T(2024, 10, 2, 23, 59), D("150.00"), None, "K2"),
        ("V3", "C2", T(2024, 10, 2, 23, 59), D("150.00"), None, "K2"),
        ("V4", None, T(2024, 6, 30, 0, 0), D("100.00"), "Card", None),
        ("V5", None, None, None, "Card", "K2"),
        ("V6", "CX", T(2024, 7, 1, 12, 0), D("0.00"), "UPI", "K3"),
    ]
    lines = [
        ("L01", "V1", "B1", 2, D("11.00"), D("22.00")),
        ("L02", "V1", "B3", 1, D("4.00"), D("4.00")),
        ("L03", "V1", "B4", 1, D("7.00"), D("7.00")),
        ("L04", "V2", "B1", 1, D("10.50"), D("10.50")),
        ("L05", "V3", "B2", 3, D("10.00"), D("30.00")),
        ("L05", "V3", "B2", 3, D("10.00"), D("30.00")),
        ("L06", "V4", "B3", None, D("5.00"), D("5.00")),
        ("L07", None, "B1", 1, D("11.00"), D("11.00")),
        ("L08", "V9", "B9", 1, D("1.00"), D("1.00")),
        ("L09", "V6", "B4", 2, D("9.00"), D("18.00")),
    ]
    return make_store(spark, medicines, batches, members, invoices, lines)
