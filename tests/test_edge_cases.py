"""Boundary, tie and null behaviour of the analyses on small made-up rows."""

import datetime as dt

import pytest
from apothecary.operators import integrity
from tests.fixtures import T, edge_store

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def store(spark):
    return edge_store(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_integrity_checks(store):
    pk = {(r[0], r[1]): r[2] for r in rows(integrity.primary_key_violations(store))}
    assert pk == {("medicines", "M3"): 2, ("members", "C2"): 2, ("invoices", "V3"): 2, ("invoice_lines", "L05"): 2}
    fk = sorted(rows(integrity.foreign_key_violations(store)))
    assert ("batches", "B6", "medicine_id", "MX") in fk
    assert ("invoices", "V6", "member_id", "CX") in fk
    assert ("invoice_lines", "L08", "invoice_id", "V9") in fk
    assert ("invoice_lines", "L08", "batch_id", "B9") in fk
    assert len(fk) == 4
    nn = sorted(rows(integrity.not_null_violations(store)))
    assert nn == sorted([
        ("batches", "B6", "stock_quantity"), ("batches", "B6", "wholesale_price"),
        ("batches", "B6", "retail_price"), ("members", "C3", "name"),
        ("invoice_lines", "L06", "quantity_sold"),
    ])


def test_domain_violations_on_raw_text(spark):
    raw = {
        "medicines": spark.createDataFrame([("M" + "9" * 10, "x")], "medicine_id string, brand_name string"),
        "batches": spark.createDataFrame(
            [("B1", "123456789.00"), ("B2", "1.005"), ("B3", "12.50")], "batch_id string, wholesale_price string"
        ),
        "members": spark.createDataFrame([("C1", "Zoë" * 34)], "member_id string, name string"),
        "invoices": spark.createDataFrame([("V1",)], "invoice_id string"),
        "invoice_lines": spark.createDataFrame([("L1",)], "line_id string"),
    }
    out = sorted(rows(integrity.domain_violations(raw)))
    assert out == sorted([
        ("medicines", "M" + "9" * 10, "medicine_id", "M" + "9" * 10),
        ("batches", "B1", "wholesale_price", "123456789.00"),
        ("batches", "B2", "wholesale_price", "1.005"),
        ("members", "C1", "name", "Zoë" * 34),
    ])
