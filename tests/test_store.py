"""Loading, conforming, saving and scanning keep every row and the declared schema."""

import datetime as dt
import tempfile
import uuid
from decimal import Decimal as D

from apothecary.operators.integrity import build_store
from apothecary.sources.schema import TABLES
from apothecary.sources.store import Store, conform, load_table, save_store, scan_table
from tests.fixtures import edge_store


def test_conform_camel_case_without_points_gives_zero(spark):
    # Made-up member rows in the original CamelCase layout, without a points column.
    raw = spark.createDataFrame(
        [("C1", " ANN  LEE ", "555-1", "2024-02-30"), ("C2", "Bob", None, "2023-05-01")],
        "CustomerID string, Name string, PhoneNumber string, RegistrationDate string",
    )
    out = conform(raw, "members")
    assert out.schema == TABLES["members"].schema
    assert [tuple(r) for r in out.orderBy("member_id").collect()] == [
        ("C1", " ANN  LEE ", "555-1", None, 0),
        ("C2", "Bob", None, dt.date(2023, 5, 1), 0),
    ]


def test_conform_keeps_explicit_null_points(spark):
    raw = spark.createDataFrame([("C1", "A", None, None, None)], "MemberID string, Name string, PhoneNumber string, RegistrationDate date, LoyaltyPointsBalance int")
    assert conform(raw, "members").first()["loyalty_points_balance"] is None


def test_load_csv_reads_bad_values_as_null(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/batches.csv"
    with open(path, "w") as f:
        f.write("batch_id,medicine_id,supplier_name,stock_quantity,wholesale_price,retail_price,manufacture_date,expiry_date\n")
        f.write("B1,M1,S,12,1.50,2.00,2024-01-01,2025-01-01\n")
        f.write("B2,M1,S,lots,1.5x,2.00,not a date,2025-01-01\n")
    df = load_table(spark, "batches", path, format="csv")
    assert df.schema == TABLES["batches"].schema
    got = {r["batch_id"]: r for r in df.collect()}
    assert got["B1"]["wholesale_price"] == D("1.50") and got["B1"]["stock_quantity"] == 12
    assert got["B2"]["stock_quantity"] is None and got["B2"]["wholesale_price"] is None
    assert got["B2"]["manufacture_date"] is None


def test_save_store_round_trip_and_no_doubling(spark):
    store = edge_store(spark)
    namespace = f"ns_{uuid.uuid4().hex[:8]}"
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r[0]: r[1] for r in save_store(store, namespace, location).collect()}
    second = {r[0]: r[1] for r in save_store(store, namespace, location).collect()}
    assert first == second == {f"{namespace}.{n}": store.table(n).count() for n in TABLES}
    saved = Store.from_catalog(spark, namespace)
    for name in TABLES:
        assert saved.table(name).schema == TABLES[name].schema
        assert sorted(map(tuple, saved.table(name).collect()), key=str) == sorted(
            map(tuple, scan_table(store, name).collect()), key=str
        )


# Made-up members in parts that differ: without points, with CamelCase names, with text for points.
MIXED_MEMBERS = [
    ("a", [("C1", "Ann", 7), ("C2", "Bob", None)], "member_id string, name string, loyalty_points_balance int"),
    ("b", [("C3", "Cid")], "member_id string, name string"),
    ("c", [("C4", 9)], "MemberID string, LoyaltyPointsBalance int"),
    ("d", [("C5", "11"), ("C6", "many")], "member_id string, loyalty_points_balance string"),
    ("e", [("C7", "x" * 101)], "MemberID string, Name string"),
]
MIXED_POINTS = {"C1": 7, "C2": None, "C3": 0, "C4": 9, "C5": 11, "C6": None, "C7": 0}


def test_parts_that_differ_keep_all_values_and_absent_points_are_zero(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows, schema in MIXED_MEMBERS:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/members/{name}")
    loaded = load_table(spark, "members", f"{folder}/members/*")
    assert [f.dataType for f in loaded.schema] == [f.dataType for f in TABLES["members"].schema]
    assert {r.member_id: r.loyalty_points_balance for r in loaded.collect()} == MIXED_POINTS

    others = edge_store(spark)
    paths = {name: f"{folder}/{name}" for name in TABLES}
    for name in set(TABLES) - {"members"}:
        others.table(name).write.parquet(paths[name])
    paths["members"] += "/*"
    namespace = f"ns_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        report = build_store(spark, paths, namespace, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
        saved = spark.table(f"{namespace}.members").collect()
        assert {r.member_id: r.loyalty_points_balance for r in saved} == MIXED_POINTS
    found = {(r.table_name, r.check_name): (r.rows_loaded, r.violations) for r in report}
    assert len(report) == 20
    assert found["members", "domain"] == (7, 2)  # points that are no number, an overlong name
    assert found["members", "not_null"] == (7, 3)
    assert found["invoices", "primary_key"] == (7, 1)
