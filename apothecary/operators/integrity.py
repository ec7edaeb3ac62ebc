"""Key, reference, required-value and domain checks, and the store-building job.

Parquet and catalog tables do not enforce the declared keys and
constraints, so they are checked with Spark jobs that report offending rows
instead of rejecting them. Each check scans a table once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apothecary.functions.skew import join_spread
from apothecary.sources.schema import TABLE_NAMES, TABLES, TableSpec
from apothecary.sources.store import (
    Store,
    conform,
    read_raw,
    save_store,
    source_column,
    table_row_counts,
)

CHECKS = ("primary_key", "foreign_key", "not_null", "domain")

_MONEY_LIMIT = 100_000_000


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def primary_key_violations(store: Store) -> DataFrame:
    """Key values that are null or held by two or more rows: ``table_name, key, row_count``."""
    parts = []
    for name in TABLE_NAMES:
        key = TABLES[name].key
        parts.append(
            store.table(name)
            .groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("key").isNull() | (F.col("row_count") > 1))
            .select(F.lit(name).alias("table_name"), "key", "row_count")
        )
    return _union(parts)


def foreign_key_violations(store: Store) -> DataFrame:
    """Non-null references with no parent row: ``table_name, key, column_name, value``.

    Checked with a left anti-join per reference; a child row repeated n times
    gives n rows.
    """
    parts = []
    for name in TABLE_NAMES:
        spec = TABLES[name]
        for column, (parent, parent_key) in spec.references.items():
            parents = store.table(parent).select(F.col(parent_key).alias("value"))
            child = store.table(name).filter(F.col(column).isNotNull()).select(
                F.col(spec.key).alias("key"), F.col(column).alias("value")
            )
            parts.append(
                join_spread(child, parents, "value", "left_anti").select(
                    F.lit(name).alias("table_name"),
                    "key",
                    F.lit(column).alias("column_name"),
                    "value",
                )
            )
    return _union(parts)


def not_null_violations(store: Store) -> DataFrame:
    """Nulls in required columns: ``table_name, key, column_name``, one row per null value."""
    parts = []
    for name in TABLE_NAMES:
        spec = TABLES[name]
        if not spec.required:
            continue
        flagged = F.array_compact(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required])
        )
        parts.append(
            store.table(name).select(
                F.lit(name).alias("table_name"),
                F.col(spec.key).alias("key"),
                F.explode(flagged).alias("column_name"),
            )
        )
    return _union(parts)


def _domain_tests(raw: DataFrame, spec: TableSpec) -> list[Column]:
    """One struct(column_name, value) per raw column value breaking its declared domain."""
    tests: list[Column] = []
    for field in spec.schema.fields:
        source = source_column(raw, spec, field.name)
        if source is None:
            continue
        col = F.col(f"`{source}`")
        text = col.cast("string")
        bad: Column | None = None
        if field.name in spec.lengths:
            bad = F.length(text) > spec.lengths[field.name]
        elif isinstance(field.dataType, T.DecimalType):
            exact = col.try_cast("decimal(38,10)")
            bad = (
                exact.isNull()
                | (F.abs(exact) >= F.lit(_MONEY_LIMIT))
                | (exact != F.round(exact, field.dataType.scale))
            )
        elif raw.schema[source].dataType != field.dataType:
            bad = col.try_cast(field.dataType).isNull()
        if bad is not None:
            tests.append(
                F.when(col.isNotNull() & bad, F.struct(F.lit(field.name).alias("column_name"), text.alias("value")))
            )
    return tests


def domain_violations(store: Store | dict[str, DataFrame | list[DataFrame]]) -> DataFrame:
    """Values longer than their declared length or outside their declared type.

    Lengths are in characters, spaces included. Money must fit decimal(10,2):
    absolute value below 100000000 with at most two decimals. Works on raw
    tables with columns of any type, whole or as lists of parts, as well as on
    a conformed store. Output: ``table_name, key, column_name, value`` (value as text).
    """
    tables = store.tables() if isinstance(store, Store) else store
    given = {n: [raw] if isinstance(raw, DataFrame) else raw for n, raw in tables.items()}
    parts = []
    for name, raw in ((name, raw) for name in TABLE_NAMES for raw in given[name]):
        spec = TABLES[name]
        tests = _domain_tests(raw, spec)
        if not tests:
            continue
        key_col = source_column(raw, spec, spec.key) or spec.key
        parts.append(
            raw.select(
                F.col(f"`{key_col}`").cast("string").alias("key"),
                F.explode(F.array_compact(F.array(*tests))).alias("_v"),
            ).select(F.lit(name).alias("table_name"), "key", "_v.column_name", "_v.value")
        )
    return _union(parts)


def violation_counts(raw: dict[str, list[DataFrame]], store: Store) -> DataFrame:
    """Rows read and violations found per table and check: 20 rows, zeros included."""
    spark = store.spark
    found = _union(
        [
            primary_key_violations(store).select("table_name", F.lit("primary_key").alias("check_name")),
            foreign_key_violations(store).select("table_name", F.lit("foreign_key").alias("check_name")),
            not_null_violations(store).select("table_name", F.lit("not_null").alias("check_name")),
            domain_violations(raw).select("table_name", F.lit("domain").alias("check_name")),
        ]
    ).groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("violations"))
    grid = spark.createDataFrame(
        [(t, c) for t in TABLE_NAMES for c in CHECKS], "table_name string, check_name string"
    )
    loaded = table_row_counts(store).withColumnRenamed("row_count", "rows_loaded")
    return (
        grid.join(loaded, "table_name", "left")
        .join(found, ["table_name", "check_name"], "left")
        .select(
            "table_name",
            "check_name",
            F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        )
    )


def build_store(
    spark: SparkSession,
    paths: dict[str, str],
    namespace: str,
    location: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Loads the five raw tables, checks them, saves them and reports violation counts.

    Rows are saved unchanged (nothing dropped or repaired); the tables and
    the report ``{namespace}.violation_report`` are overwritten on each run,
    so running twice gives the same result. Returns the saved report.
    """
    raw = {name: read_raw(spark, name, path, format) for name, path in paths.items()}
    store = Store(**{name: _union([conform(part, name) for part in raw[name]]) for name in TABLE_NAMES})
    report = violation_counts(raw, store)
    save_store(store, namespace, location).collect()
    report.write.mode("overwrite").format("parquet").saveAsTable(f"`{namespace}`.`violation_report`")
    return spark.table(f"`{namespace}`.`violation_report`")


PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'medicines' AS table_name, medicine_id AS key, COUNT(*) AS row_count FROM medicines GROUP BY 2 HAVING COUNT(*) > 1 OR medicine_id IS NULL
UNION ALL SELECT 'batches', batch_id, COUNT(*) FROM batches GROUP BY 2 HAVING COUNT(*) > 1 OR batch_id IS NULL
UNION ALL SELECT 'members', member_id, COUNT(*) FROM members GROUP BY 2 HAVING COUNT(*) > 1 OR member_id IS NULL
UNION ALL SELECT 'invoices', invoice_id, COUNT(*) FROM invoices GROUP BY 2 HAVING COUNT(*) > 1 OR invoice_id IS NULL
UNION ALL SELECT 'invoice_lines', line_id, COUNT(*) FROM invoice_lines GROUP BY 2 HAVING COUNT(*) > 1 OR line_id IS NULL
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'batches' AS table_name, batch_id AS key, 'medicine_id' AS column_name, medicine_id AS value FROM batches
  WHERE medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT medicine_id FROM medicines WHERE medicine_id IS NOT NULL)
UNION ALL SELECT 'invoices', invoice_id, 'member_id', member_id FROM invoices
  WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION ALL SELECT 'invoice_lines', line_id, 'invoice_id', invoice_id FROM invoice_lines
  WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
UNION ALL SELECT 'invoice_lines', line_id, 'batch_id', batch_id FROM invoice_lines
  WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM batches WHERE batch_id IS NOT NULL)
"""

NOT_NULL_VIOLATIONS_SQL = """
SELECT 'batches' AS table_name, batch_id AS key, 'stock_quantity' AS column_name FROM batches WHERE stock_quantity IS NULL
UNION ALL SELECT 'batches', batch_id, 'wholesale_price' FROM batches WHERE wholesale_price IS NULL
UNION ALL SELECT 'batches', batch_id, 'retail_price' FROM batches WHERE retail_price IS NULL
UNION ALL SELECT 'members', member_id, 'name' FROM members WHERE name IS NULL
UNION ALL SELECT 'invoice_lines', line_id, 'quantity_sold' FROM invoice_lines WHERE quantity_sold IS NULL
UNION ALL SELECT 'invoice_lines', line_id, 'price_at_sale' FROM invoice_lines WHERE price_at_sale IS NULL
UNION ALL SELECT 'invoice_lines', line_id, 'line_total' FROM invoice_lines WHERE line_total IS NULL
"""

# Over-long text only: the stored money columns are decimal(10,2) and always fit.
DOMAIN_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'medicines' AS t, medicine_id AS key, 'medicine_id' AS c, medicine_id AS value, 10 AS n FROM medicines
  UNION ALL SELECT 'medicines', medicine_id, 'brand_name', brand_name, 150 FROM medicines
  UNION ALL SELECT 'medicines', medicine_id, 'active_ingredient', active_ingredient, 500 FROM medicines
  UNION ALL SELECT 'medicines', medicine_id, 'category', category, 150 FROM medicines
  UNION ALL SELECT 'medicines', medicine_id, 'manufacturer', manufacturer, 150 FROM medicines
  UNION ALL SELECT 'medicines', medicine_id, 'dosage_form', dosage_form, 100 FROM medicines
  UNION ALL SELECT 'medicines', medicine_id, 'requires_prescription', requires_prescription, 50 FROM medicines
  UNION ALL SELECT 'batches', batch_id, 'batch_id', batch_id, 15 FROM batches
  UNION ALL SELECT 'batches', batch_id, 'medicine_id', medicine_id, 10 FROM batches
  UNION ALL SELECT 'batches', batch_id, 'supplier_name', supplier_name, 100 FROM batches
  UNION ALL SELECT 'members', member_id, 'member_id', member_id, 10 FROM members
  UNION ALL SELECT 'members', member_id, 'name', name, 100 FROM members
  UNION ALL SELECT 'members', member_id, 'phone_number', phone_number, 15 FROM members
  UNION ALL SELECT 'invoices', invoice_id, 'invoice_id', invoice_id, 15 FROM invoices
  UNION ALL SELECT 'invoices', invoice_id, 'member_id', member_id, 10 FROM invoices
  UNION ALL SELECT 'invoices', invoice_id, 'payment_method', payment_method, 50 FROM invoices
  UNION ALL SELECT 'invoices', invoice_id, 'cashier_id', cashier_id, 10 FROM invoices
  UNION ALL SELECT 'invoice_lines', line_id, 'line_id', line_id, 20 FROM invoice_lines
  UNION ALL SELECT 'invoice_lines', line_id, 'invoice_id', invoice_id, 15 FROM invoice_lines
  UNION ALL SELECT 'invoice_lines', line_id, 'batch_id', batch_id, 15 FROM invoice_lines
)
SELECT t AS table_name, key, c AS column_name, value FROM v WHERE value IS NOT NULL AND length(value) > n
"""
