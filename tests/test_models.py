"""Learned analyses checked against what actually happened in held-out data."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from apothecary import jobs
from tests.conftest import duck_for

END = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return float((ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


def test_churn_scores_rank_lapsed_members_first(spark, folder):
    scored = jobs.churn_prediction(spark, folder).toPandas()
    as_of = END - dt.timedelta(days=jobs.CHURN_HOLDOUT_DAYS)
    con = duck_for(folder)
    eligible = con.execute(
        f"SELECT DISTINCT member_id FROM invoices WHERE member_id IS NOT NULL AND transaction_date < DATE '{as_of}'"
    ).df()
    assert set(scored.member_id) == set(eligible.member_id)
    assert scored.churn_probability.between(0, 1).all()
    came_back = con.execute(
        f"SELECT DISTINCT member_id FROM invoices WHERE transaction_date >= DATE '{as_of}' "
        f"AND transaction_date < DATE '{as_of}' + INTERVAL 90 DAY"
    ).df()
    labels = (~scored.member_id.isin(came_back.member_id)).astype(int).to_numpy()
    assert _auc(labels, scored.churn_probability.to_numpy()) >= 0.60


def test_spend_forecast_finds_the_big_spenders_and_the_total(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    forecast = jobs.lifetime_value_forecast(spark, folder).toPandas()
    as_of = END - dt.timedelta(days=jobs.SPEND_HOLDOUT_DAYS)
    actual = duck_for(folder).execute(
        f"""SELECT member_id, CAST(coalesce(sum(total_amount) FILTER (WHERE transaction_date >= DATE '{as_of}'
              AND transaction_date < DATE '{as_of}' + INTERVAL 365 DAY), 0) AS DOUBLE) AS spent
            FROM (SELECT DISTINCT * FROM invoices) WHERE member_id IS NOT NULL
            GROUP BY 1 HAVING min(transaction_date) < DATE '{as_of}'"""
    ).df()
    both = forecast.merge(actual, on="member_id", how="outer")
    assert len(both) == len(forecast) == len(actual) >= 1000
    assert (both.forecast_spend >= 0).all() and np.isfinite(both.forecast_spend).all()
    top = both.nlargest(-(-len(both) // 10), "forecast_spend")
    assert top.spent.sum() >= 0.3 * both.spent.sum()
    assert abs(both.forecast_spend.sum() - both.spent.sum()) <= 0.5 * both.spent.sum()


def test_demand_forecast_total_is_close(spark, folder):
    forecast = jobs.demand_forecast(spark, folder).toPandas()
    as_of = END - dt.timedelta(days=jobs.DEMAND_HOLDOUT_DAYS)
    con = duck_for(folder)
    sold = con.execute(
        "SELECT DISTINCT b.medicine_id FROM invoice_lines i JOIN invoices s ON i.invoice_id = s.invoice_id "
        "JOIN batches b ON i.batch_id = b.batch_id WHERE b.medicine_id IS NOT NULL "
        f"AND s.transaction_date >= DATE '{as_of}' - INTERVAL 365 DAY AND s.transaction_date < DATE '{as_of}'"
    ).df()
    assert set(forecast.medicine_id) == set(sold.medicine_id)
    assert (forecast.forecast_units >= 0).all()
    actual = con.execute(
        "SELECT b.medicine_id, SUM(i.quantity_sold) AS units FROM invoice_lines i "
        "JOIN invoices s ON i.invoice_id = s.invoice_id JOIN batches b ON i.batch_id = b.batch_id "
        f"WHERE s.transaction_date >= DATE '{as_of}' AND s.transaction_date < DATE '{as_of}' + INTERVAL 30 DAY GROUP BY 1"
    ).df()
    merged = forecast.merge(actual, on="medicine_id", how="left").fillna({"units": 0})
    assert abs(merged.forecast_units.sum() - merged.units.sum()) / merged.units.sum() <= 0.5


def test_segments_are_a_consistent_partition(spark, folder):
    seg = jobs.member_segments(spark, folder).toPandas()
    assert set(seg.segment) == set(range(5))
    # A member whose invoices all lack a time has no recency; it clusters as the oldest.
    recency = seg.recency_days.astype(float)
    x = np.c_[
        recency.fillna(recency.max()),
        np.log1p(seg.frequency.astype(float)),
        np.log1p(seg.monetary.astype(float)),
    ]
    x = (x - x.mean(0)) / x.std(0)
    means = np.array([x[seg.segment.to_numpy() == k].mean(0) for k in range(5)])
    dist = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = dist[np.arange(len(x)), seg.segment.to_numpy()]
    assert (own <= dist.min(1) + 1e-9).all()
    same = seg.groupby(["recency_days", "frequency", "monetary"]).segment.nunique()
    assert (same == 1).all()


def test_recommendations_are_new_ranked_catalogue_items(spark, folder):
    recs = jobs.product_recommendations(spark, folder).toPandas()
    con = duck_for(folder)
    bought = con.execute(
        "SELECT DISTINCT s.member_id, b.medicine_id FROM invoice_lines i JOIN invoices s ON i.invoice_id = s.invoice_id "
        "JOIN batches b ON i.batch_id = b.batch_id WHERE s.member_id IS NOT NULL AND b.medicine_id IS NOT NULL"
    ).df()
    catalogue = set(con.execute("SELECT medicine_id FROM medicines").df().medicine_id)
    assert set(recs.member_id) == set(bought.member_id)
    assert recs.merge(bought, on=["member_id", "medicine_id"]).empty
    assert set(recs.medicine_id) <= catalogue
    for _, group in recs.groupby("member_id"):
        group = group.sort_values("rec_rank")
        assert list(group.rec_rank) == list(range(1, len(group) + 1)) and len(group) <= 10
        assert (np.diff(group.score.to_numpy()) <= 1e-12).all()
