"""Streaming jobs over small made-up files, including a stop and restart midway."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pytest
from pyspark import TaskContext

from apothecary.sources.schema import BATCHES, INVOICE_LINES, INVOICES, MEDICINES
from apothecary.streaming import aggregates, ingest
from tests.fixtures import T


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


INVOICE_ROWS = [
    [("V1", "C1", T(2024, 1, 1, 9), D("10.00"), "Cash", "K1"), ("V2", None, T(2024, 1, 1, 10), D("5.00"), "UPI", "K1")],
    [("V1", "C1", T(2024, 1, 1, 9), D("10.00"), "Cash", "K1"), ("V3", "C9", None, None, None, None)],
    [("V4", "C1", T(2023, 12, 31, 9), D("7.00"), "Card", "K2"), ("V2", None, T(2024, 1, 1, 10), D("5.00"), "UPI", "K1")],
]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_drops_resent_rows_and_survives_restart(spark, work):
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    _land(spark, INVOICE_ROWS[0], INVOICES.schema, f"{src}/a0")
    ingest.ingest_invoices(spark, f"{src}/a*", table, ckpt).awaitTermination()
    # Stop, more files arrive, restart from the same checkpoint.
    _land(spark, INVOICE_ROWS[1], INVOICES.schema, f"{src}/a1")
    _land(spark, INVOICE_ROWS[2], INVOICES.schema, f"{src}/a2")
    ingest.ingest_invoices(spark, f"{src}/a*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    stored = sorted(tuple(r) for r in ingest.read_ingested_invoices(spark, table).collect())
    expected = sorted({r for part in INVOICE_ROWS for r in part})
    assert stored == expected


def test_upsert_keeps_last_arrival_per_line(spark, work):
    src, changes, ckpt = f"{work}/src", f"{work}/changes", f"{work}/ckpt"
    first = [("L1", "V1", "B1", 1, D("1.00"), D("1.00")), ("L2", "V1", "B1", 1, D("2.00"), D("2.00")),
             ("L1", "V1", "B1", 2, D("1.00"), D("2.00"))]
    second = [("L2", "V1", "B1", 5, D("2.00"), D("10.00")), (None, "V1", "B1", 1, D("1.00"), D("1.00"))]
    _land(spark, first, INVOICE_LINES.schema, f"{src}/a0")
    ingest.upsert_lines(spark, f"{src}/a*", changes, ckpt).awaitTermination()
    _land(spark, second, INVOICE_LINES.schema, f"{src}/a1")
    ingest.upsert_lines(spark, f"{src}/a*", changes, ckpt).awaitTermination()
    merged = sorted(tuple(r) for r in ingest.read_upserted_lines(spark, changes).collect())
    assert merged == [("L1", "V1", "B1", 2, D("1.00"), D("2.00")), ("L2", "V1", "B1", 5, D("2.00"), D("10.00"))]


def test_running_hourly_totals_do_not_double_count_after_restart(spark, work):
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    _land(spark, INVOICE_ROWS[0], INVOICES.schema, f"{src}/a0")
    aggregates.stream_peak_hours(spark, f"{src}/a*", out, ckpt).awaitTermination()
    _land(spark, INVOICE_ROWS[1] + INVOICE_ROWS[2], INVOICES.schema, f"{src}/a1")
    aggregates.stream_peak_hours(spark, f"{src}/a*", out, ckpt).awaitTermination()
    got = {r[0]: (r[1], r[2]) for r in aggregates.read_result(spark, out, aggregates.PEAK_HOURS_SCHEMA).collect()}
    assert got == {9: (3, D("27.00")), 10: (2, D("10.00")), None: (1, None)}


def test_watermark_discards_too_late_invoices(spark, work):
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    base = dt.datetime(2024, 3, 1, 8, 30)
    rows0 = [("V1", None, base, D("1.00"), None, None), ("V2", None, base + dt.timedelta(days=3), D("2.00"), None, None)]
    _land(spark, rows0, INVOICES.schema, f"{src}/a0")
    aggregates.stream_hourly_revenue_watermark(spark, f"{src}/a*", out, ckpt).awaitTermination()
    # Arrives three days late for its hour: beyond the two-day tolerance, so discarded.
    late = [("V3", None, base + dt.timedelta(minutes=5), D("4.00"), None, None),
            ("V4", None, base + dt.timedelta(days=6), D("8.00"), None, None)]
    _land(spark, late, INVOICES.schema, f"{src}/a1")
    aggregates.stream_hourly_revenue_watermark(spark, f"{src}/a*", out, ckpt).awaitTermination()
    got = {r[0]: (r[2], r[3]) for r in aggregates.read_hourly_windows(spark, out).collect()}
    assert got[dt.datetime(2024, 3, 1, 8)] == (1, D("1.00"))


BATCH_ROWS = [("B1", "M1", "S", 5, D("1.00"), D("3.00"), None, None), ("B2", "M2", "S", 5, None, D("3.00"), None, None)]
MEDICINE_ROWS = [("M1", "Alpha", "a", "Tablet", "Acme", "oral", "0")] * 2


def _line(line_id, invoice_id, batch_id="B1", quantity=2):
    return (line_id, invoice_id, batch_id, quantity, D("3.00"), D("6.00"))


# Made-up arrivals: lines before their invoice, a correction, a corrected line that lacks a value.
ARRIVALS = [
    ("invoice_lines", [_line("L1", "V1"), _line("L2", "V2"), _line("L3", "V1", "B9"), _line("L4", None), _line(None, "V1")]),
    ("batches", BATCH_ROWS),
    ("medicines", MEDICINE_ROWS),
    ("invoices", INVOICE_ROWS[0]),
    ("invoice_lines", [_line("L1", "V1", quantity=5), _line("L5", "V3"), _line("L6", "V1", "B2")]),
    ("invoices", INVOICE_ROWS[1]),
    ("invoice_lines", [_line("L2", "V2", quantity=None)]),
]
SCHEMAS = {"invoice_lines": INVOICE_LINES, "invoices": INVOICES, "batches": BATCHES, "medicines": MEDICINES}
FACT = {"L1": (None, D("10.00")), "L5": (None, D("4.00"))}
QUARANTINE = {"L2": ("value", None), "L3": ("batch", None), "L4": ("invoice", D("4.00")), "L6": ("medicine", None)}


def _by_line(rows):
    found = rows.collect()
    assert len({r.line_id for r in found}) == len(found)
    return {r.line_id: (r.missing, r.profit) for r in found}


def test_a_running_result_is_not_aggregated_in_one_task(spark, work):
    def task(batches):
        for _ in batches:
            yield pa.record_batch({"task": pa.array([TaskContext.get().partitionId()], pa.int32())})

    aggregates._write_version(spark.range(0, 4, 1, 4).mapInArrow(task, "task int"), 0, work)
    written = spark.read.parquet(work)
    assert {row.task for row in written.collect()} == {0, 1, 2, 3}
    assert len(written.inputFiles()) == 1
