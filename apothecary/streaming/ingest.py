"""Continuous ingestion of arriving invoice and invoice-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from apothecary.functions.measures import month_label
from apothecary.functions.partitions import parts_for
from apothecary.sources.schema import INVOICE_LINES, INVOICES
from apothecary.streaming.common import (
    ARRIVAL,
    batch_folder,
    read_arriving,
    read_batches,
    run,
    with_arrival,
)
from apothecary.streaming.merged_table import BUCKETS, MergedTable

# Partition column of the stored invoices: the 'yyyy-MM' of the sale time.
SALE_MONTH = "sale_month"
MONTHS_A_YEAR = 12


def ingest_invoices(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends arriving invoice rows to the stored table at ``table_dir``, dropping resent rows.

    A row resent verbatim, in the same or a later file, is stored once: each
    micro-batch is grouped by all columns together with the rows already stored
    by earlier batches. Stored rows are partitioned by sale month, and a resent
    row has the same sale time, so each batch reads back only the months it
    touches (a calendar-bounded list). Rows are shuffled once, by month and part
    of a month, so that each task writes few files. Rows are never repaired. The
    batch's own earlier output is excluded from the check and replaced, so a
    replayed batch writes the same rows again.
    """
    columns = INVOICES.columns
    stored_schema = T.StructType([*INVOICES.schema.fields, T.StructField(SALE_MONTH, T.StringType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns, month_label().alias(SALE_MONTH), F.lit(True).alias("_new"))
        stored = read_batches(spark, table_dir, stored_schema, exclude_batch=batch_id)
        if stored is not None:
            months = [r[0] for r in rows.select(SALE_MONTH).distinct().collect()]
            known = [m for m in months if m is not None]
            in_months = F.col(SALE_MONTH).isin(known) if known else F.lit(False)
            if None in months:
                in_months = in_months | F.col(SALE_MONTH).isNull()
            rows = rows.unionByName(stored.filter(in_months).withColumn("_new", F.lit(False)))
        parts = parts_for(rows)
        part_of_month = F.pmod(F.hash("invoice_id"), F.lit(-(-parts // MONTHS_A_YEAR)))
        (
            rows.withColumn("_part", part_of_month)
            .repartition(parts, SALE_MONTH, "_part")
            .groupBy(SALE_MONTH, "_part", *columns)
            .agg(F.min("_new").alias("_new"))
            .where("_new")
            .select(*columns, SALE_MONTH)
            .write.mode("overwrite")
            .partitionBy(SALE_MONTH)
            .parquet(batch_folder(table_dir, batch_id))
        )

    stream = read_arriving(spark, "invoices", source_dir, max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(write_batch), checkpoint_dir, available_now)


def read_ingested_invoices(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored invoices table written by :func:`ingest_invoices`."""
    stored_schema = T.StructType([*INVOICES.schema.fields, T.StructField(SALE_MONTH, T.StringType())])
    stored = read_batches(spark, table_dir, stored_schema)
    if stored is None:
        return spark.createDataFrame([], INVOICES.schema)
    return stored.select(*INVOICES.columns)


def _stored_lines(spark: SparkSession, table_dir: str, buckets: int = BUCKETS) -> MergedTable:
    schema = T.StructType([*INVOICE_LINES.schema.fields, *ARRIVAL.fields])
    return MergedTable(spark, table_dir, schema, "line_id", buckets=buckets)


def upsert_lines(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Merges arriving invoice-line rows into the stored lines table by line_id.

    After each batch the table has one row per line_id: the last to arrive, with files in path
    order and rows in file order. Rows keep that place, so the result does not depend on how
    files were grouped into batches. Rows without a line_id are not stored.
    """
    table = _stored_lines(spark, table_dir, buckets)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.where(F.col("line_id").isNotNull()).persist()
        try:
            table.merge(changes, ARRIVAL.names, f"{checkpoint_dir} {batch_id}")
        finally:
            changes.unpersist()

    stream = with_arrival(
        read_arriving(spark, "invoice_lines", source_dir, max_files_per_trigger), INVOICE_LINES.columns
    )
    return run(stream.writeStream.foreachBatch(write_batch), checkpoint_dir, available_now)


def read_upserted_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored lines table: one row per line_id."""
    return _stored_lines(spark, table_dir).rows().select(*INVOICE_LINES.columns)
