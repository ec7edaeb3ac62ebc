"""The daily report saves every analysis and runs several at a time."""

import datetime as dt
import threading

from apothecary.plans import report
from apothecary.sources.store import Store
from tests.conftest import spark


def test_analyses_run_side_by_side(spark, tmp_path, monkeypatch):
    together = threading.Barrier(2, timeout=30)

    def analysis(rows):
        def run(store):
            together.wait()
            return store.medicines.limit(rows)

        return run

    monkeypatch.setattr(report, "classic_analyses", lambda as_of: {"first": analysis(1), "second": analysis(2)})
    store = Store(spark.range(5), None, None, None, None)
    found = report.daily_report_run(store, dt.date(2025, 1, 1), str(tmp_path)).collect()
    assert [(r.analysis, r.path, r.rows) for r in found] == [
        ("first", f"{tmp_path}/first", 1),
        ("second", f"{tmp_path}/second", 2),
    ]
