"""Streams into stored tables shuffle many lines seldom and write few files."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from apothecary.sources.schema import BATCHES, INVOICE_LINES, INVOICES, MEDICINES
from apothecary.streaming import ingest
from tests.conftest import spark


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast or to bring into one partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield [spark.createDataFrame([], t.schema) for t in (INVOICE_LINES, INVOICES, BATCHES, MEDICINES)]
    for name, value in before.items():
        spark.conf.set(name, value)


def _line_shuffles(rows, capsys):
    capsys.readouterr()
    rows.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*line_id", capsys.readouterr().out))


def _kept(spark, table, folder):
    """Stored and read again, since plans of empty tables in memory are cut short."""
    table.write.parquet(folder)
    return spark.read.parquet(folder)


def test_each_month_of_a_batch_is_one_file_while_small(spark, large_tables, tmp_path):
    rows = [
        (f"V{i:03}", None, dt.datetime(2024, 1 + i % 12, 1), Decimal(i), "Cash", "K") for i in range(240)  # made up
    ]
    spark.createDataFrame(rows, INVOICES.schema).write.parquet(f"{tmp_path}/in")
    ingest.ingest_invoices(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    stored = ingest.read_ingested_invoices(spark, f"{tmp_path}/out")
    assert stored.count() == 240
    assert len(stored.inputFiles()) == 12
