"""Losses, double doses and shared phones, on small made-up tables with ties, nulls and repeats."""

import random
from decimal import Decimal as D

from apothecary.plans import losses, outreach
from tests.fixtures import make_store
from tests.test_stock import DAY, batch, line, rows, sale


def test_missing_units_between_counts(spark):
    log = [
        (1, "B1", DAY(2024, 1, 1), "Delivery", 20),
        (1, "B1", DAY(2024, 1, 1), "Delivery", 20),
        (2, "B1", DAY(2024, 1, 31), "count", 99),
        (3, "B1", DAY(2024, 1, 31), " COUNT", 15),  # the later entry of one day counts
        (4, "B1", DAY(2024, 2, 1), "delivery", 5),
        (5, "B1", DAY(2024, 2, 29), "count", 21),
        (6, "B1", DAY(2024, 3, 31), "count", None),
        (7, "BX", DAY(2024, 1, 31), "count", 2),
    ]
    invoices = [sale("V1", DAY(2024, 1, 31)), sale("V1", DAY(2024, 1, 31)), sale("V2", DAY(2024, 3, 1)), sale("V3", None)]
    lines = [line("L1", "V1", "B1", 3), line("L1", "V1", "B1", 3), line("L1", "V1", "B1", 1)]
    lines += [line("L2", "V2", "B1", 9), line("L3", "V3", "B1", 9), line("L4", "V1", "B1", None)]
    store = make_store(spark, batches=[batch("B1", "M1")], invoices=invoices, invoice_lines=lines, stock_log=log)
    assert rows(losses.stock_shrinkage(store)) == {
        ("B1", DAY(2024, 1, 31), None, 0, 20, 4, 15, 1, D("2.00")),
        ("B1", DAY(2024, 2, 29), DAY(2024, 1, 31), 15, 5, 0, 21, -1, D("-2.00")),
        ("BX", DAY(2024, 1, 31), None, 0, 0, 0, 2, -2, None),
    }


def test_passed_over_units_equal_those_of_every_pair(spark):
    draw = random.Random(3)
    day = lambda: DAY(2024, draw.randint(1, 3), draw.randint(1, 28))
    batches = [
        batch(f"B{k}", draw.choice(["M1", "M2", None]), draw.choice([None, 0, 4, 30]), draw.choice([None, "2.00"]), expiry=draw.choice([None, *(day() for _ in range(9))]))
        for k in range(120)
    ]
    log = [(k, f"B{draw.randrange(124)}", draw.choice([None, day(), day(), day()]), draw.choice(["delivery", "count"]), 1) for k in range(270)]
    invoices = [sale(f"V{k}", day()) for k in range(50)]
    lines = [line(f"L{k}", f"V{draw.randrange(52)}", f"B{draw.randrange(124)}", draw.choice([None, 1, 2, 5])) for k in range(900)]
    when = {i[0]: i[2].date() for i in invoices}
    known = {b[0]: b for b in batches}
    expected = set()
    for b in batches:
        first = min((e[2] for e in log if e[1] == b[0] and e[3] == "delivery" and e[2]), default=None)
        if not (b[1] and b[3] and b[7] and first):
            continue
        others = [(l, known.get(l[2])) for l in lines if l[1] in when and first <= when[l[1]] <= b[7]]
        passed = sum(l[3] or 0 for l, o in others if o and o[1] == b[1] and o[7] and o[7] > b[7])
        if passed:
            units = min(b[3], passed)
            expected.add((b[0], b[1], b[7], passed, units, b[4] and units * b[4]))
    store = make_store(spark, batches=batches, invoices=invoices, invoice_lines=lines, stock_log=log)
    found = losses.passed_over_batches(store)
    assert len(expected) > 3 and rows(found) == expected
    assert "Generate" not in found._jdf.queryExecution().toString()  # no sale is copied


def test_double_doses_within_thirty_days(spark):
    def medicine(medicine_id, ingredients):
        return (medicine_id, "brand", ingredients, None, None, None, None)

    medicines = [medicine("M1", "Alpha + beta+beta"), medicine("M2", " ALPHA"), medicine("M2", " ALPHA"), medicine("M3", "beta"), medicine("M4", None)]
    batches = [batch(f"B{k}", f"M{k}") for k in range(1, 6)]
    sales = [("C1", 1, DAY(2024, 1, 1)), ("C1", 2, DAY(2024, 1, 31)), ("C1", 3, DAY(2024, 2, 1)), ("C1", 2, DAY(2024, 6, 1))]
    sales += [("C2", 1, DAY(2024, 1, 1)), ("C2", 1, DAY(2024, 1, 2)), (None, 1, DAY(2024, 1, 1)), (None, 2, DAY(2024, 1, 1)), ("C2", 4, DAY(2024, 1, 1))]
    sales += [("C3", 1, DAY(2024, 1, 1)), ("C3", 2, DAY(2024, 1, 1)), ("C3", 3, DAY(2024, 1, 1)), ("C3", 5, DAY(2024, 1, 1))]
    store = make_store(
        spark, medicines=medicines, batches=batches,
        invoices=[sale(f"V{k}", day, member) for k, (member, _, day) in enumerate(sales)],
        invoice_lines=[line(f"L{k}", f"V{k}", f"B{b}", None) for k, (_, b, _) in enumerate(sales)],
    )
    assert rows(outreach.duplicate_therapy_alerts(store)) == {
        ("C1", "alpha", 2, DAY(2024, 1, 31)),
        ("C3", "alpha", 2, DAY(2024, 1, 1)),
        ("C3", "beta", 2, DAY(2024, 1, 1)),
    }


def test_contacts_follow_chains_of_phones(spark):
    # Made-up numbers: one chain of 40 members in order, a shared phone, and members without any.
    members = [(f"C{k:02}", None, f"+0{k // 2 + 700}-1", None, None) for k in range(40)]
    members += [(f"C{k:02}", None, f"{(k + 1) // 2 + 700} 1 Ext. {k}", None, None) for k in range(39)]
    members += [(f"D{k}", None, "(555) 1", None, k) for k in range(5)] + [("D1", None, None, None, None)]
    members += [("E1", None, None, None, None), ("E2", None, "ext 5", None, None), ("E3", None, "000", None, None)]
    store = make_store(spark, members=members)
    expected = {(f"C{k:02}", "C00", 40) for k in range(40)} | {(f"D{k}", "D0", 5) for k in range(5)}
    assert rows(outreach.member_contacts(store)) == expected | {(e, e, 1) for e in ("E1", "E2", "E3")}
    assert rows(outreach.member_contacts(make_store(spark, members=[]))) == set()
