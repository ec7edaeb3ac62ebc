"""Approximate summaries stay within their stated error of the exact answers."""

import math
import os

import pytest

from apothecary import jobs
from tests.conftest import duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_members_monthly(spark, folder):
    got = {r["month"]: r for r in jobs.approx_distinct_members_monthly(spark, folder).collect()}
    exact = duck_for(folder).execute(
        "SELECT strftime(transaction_date, '%Y-%m'), COUNT(DISTINCT member_id), COUNT(*) FROM invoices "
        "WHERE transaction_date IS NOT NULL AND member_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, members, invoices in exact:
        assert got[month]["invoices"] == invoices
        assert abs(got[month]["approx_members"] - members) <= 0.05 * members


def test_invoice_value_quantiles(spark, folder):
    got = {r["month"]: r for r in jobs.approx_invoice_value_quantiles(spark, folder).collect()}
    con = duck_for(folder)
    months = con.execute(
        "SELECT strftime(transaction_date, '%Y-%m') AS m, list(total_amount ORDER BY total_amount) "
        "FROM invoices WHERE transaction_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _ in months}
    for month, amounts in months:
        n = len(amounts)
        assert got[month]["invoices"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = got[month][col]
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, f"{month} {col} is not an amount of that month"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_buyers_per_medicine(spark, folder):
    got = {r["medicine_id"]: r for r in jobs.approx_distinct_buyers_per_medicine(spark, folder).collect()}
    exact = duck_for(folder).execute(
        "SELECT b.medicine_id, COUNT(DISTINCT s.member_id), COUNT(*) FROM invoice_lines i "
        "JOIN invoices s ON i.invoice_id = s.invoice_id JOIN batches b ON i.batch_id = b.batch_id "
        "WHERE s.member_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for med, buyers, lines in exact:
        assert got[med]["lines"] == lines
        assert abs(got[med]["approx_buyers"] - buyers) <= 0.05 * buyers
