import pytest

from apothecary.functions import partitions
from apothecary.plans import  outreach, stock
from apothecary.sources.store import Store


def _store(spark, invoices: int) -> Store:
    lines = spark.range(3 * invoices, numPartitions=1).selectExpr(
        "concat('L', id) AS line_id",
        "concat('V', id div 3) AS invoice_id",
        "concat('B', id % 7) AS batch_id",
        "1 AS quantity_sold",
    )
    sold = spark.range(invoices).selectExpr(
        "concat('V', id) AS invoice_id",
        "concat('C', id % 50) AS member_id",
        "TIMESTAMP_NTZ '2024-05-01 10:00:00' AS transaction_date",
        "CAST(5 AS DECIMAL(10,2)) AS total_amount",
    )
    batches = spark.range(7).selectExpr(
        "concat('B', id) AS batch_id", "concat('M', id % 5) AS medicine_id", "DATE '2024-06-01' AS expiry_date"
    )
    medicines = spark.range(5).selectExpr(
        "concat('M', id) AS medicine_id",
        "concat('Brand ', id) AS brand_name",
        "'ibuprofen' AS active_ingredient",
        "'no' AS requires_prescription",
    )
    people = spark.range(50).selectExpr(
        "concat('C', id) AS member_id",
        "concat('Member ', id) AS name",
        "concat('555-', id) AS phone_number",
        "CAST(80 + id AS INT) AS loyalty_points_balance",
    )
    return Store(medicines, batches, people, sold, lines)


@pytest.fixture
def no_broadcast(spark):
    """Joins shuffle both sides, as they do between large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange shufflepartitionid")


def test_parts_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PART", 100)
    assert partitions.parts_for(spark.range(5_001)) == 51
    assert partitions.parts_for(spark.range(1)) == spark.sparkContext.defaultParallelism


def test_sales_lines_shuffle_each_table_once(spark, no_broadcast):
    lines = stock.sales_lines(_store(spark, 100))
    assert _shuffles(lines) == 2
    assert lines.count() == 300


def test_duplicate_therapy_reads_no_more_of_a_line_than_its_batch(spark, no_broadcast):
    alerts = outreach.duplicate_therapy_alerts(_store(spark, 100))
    assert "line_id" not in alerts._jdf.queryExecution().optimizedPlan().toString().split("Range")[0]
    assert _shuffles(alerts) <= 8
    assert alerts.count() == 50
