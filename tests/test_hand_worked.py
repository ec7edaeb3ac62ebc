"""Analyses against results worked out by hand; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from apothecary.operators import integrity
from apothecary.sources.schema import TABLES
from apothecary.sources.store import load_table
from tests.fixtures import make_store

T, DAY = dt.datetime, dt.date


def medicine(key, flag="0"):
    return (key, f"Brand {key}", "x", "Tablet", "Acme", "oral", flag)


def batch(key, medicine_id, stock, expiry=DAY(2026, 1, 1)):
    return (key, medicine_id, "S", stock, D("5.00"), D("7.00"), DAY(2024, 1, 1), expiry)


def invoice(key, member, when, amount="1.00"):
    return (key, member, when, D(amount), "Cash", "K1")


def line(key, invoice_id, batch_id, units=5, price="7.00"):
    return (key, invoice_id, batch_id, units, D(price), D(price) * units)


def rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_domain_checks_find_columns_by_their_original_names(spark):
    store = make_store(
        spark,
        medicines=[("M1", "B" * 600, "x", "Tablet", "Acme", "oral", "0")],
        members=[("C1", "Ann", "1" * 40, DAY(2020, 1, 1), 5)],
    )
    raw = store.tables()
    renamed = {}
    for name, found in raw.items():
        aliases = TABLES[name].aliases
        renamed[name] = found.toDF(*[(*aliases.get(c, ()), c)[0] for c in found.columns])
    assert any(renamed[name].columns != raw[name].columns for name in raw)
    expected = rows(integrity.domain_violations(raw))
    assert expected and rows(integrity.domain_violations(renamed)) == expected


def test_parts_with_different_columns_keep_their_values_in_either_order(spark, tmp_path):
    members_table = make_store(spark, members=[("C1", "Ann", "1", DAY(2020, 1, 1), 7)]).members
    for k, order in enumerate([(0, 1), (1, 0)]):
        parts = [members_table, members_table.drop("loyalty_points_balance")]
        for i in order:
            parts[i].coalesce(1).write.mode("append").parquet(str(tmp_path / f"members{k}"))
        loaded = load_table(spark, "members", str(tmp_path / f"members{k}"))
        assert sorted((r.loyalty_points_balance for r in loaded.collect()), key=str) == [0, 7]
