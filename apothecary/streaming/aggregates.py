"""Running aggregates over arriving invoices."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from apothecary.functions.measures import money_sum, month_label
from apothecary.streaming.common import (
    batch_folder,
    instant_wall_clock,
    is_missing_path,
    read_arriving,
    read_batches,
    run,
    wall_clock_instant,
)


#: Versions of a running result that are kept for readers.
KEPT_VERSIONS = 3


def _write_version(result: DataFrame, version: int, out_dir: str) -> None:
    # The few rows are shuffled into one file. Coalescing would have one task aggregate every
    # partition and hold the memory of all.
    one = result.withColumn("version", F.lit(version).cast("long")).repartition(1)
    one.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/turn={version % KEPT_VERSIONS}")


def _complete_to_folder(result: DataFrame, out_dir: str):
    # In complete mode every micro-batch carries the whole result, a few rows. Versions take turns
    # in a few folders, one file each, so readers always find the last complete one.
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_version(batch, batch_id, out_dir)

    return result.writeStream.outputMode("complete").foreachBatch(write_batch)


def stream_peak_hours(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps invoice count and revenue per hour of day up to date as invoices arrive.

    The state is one row per hour (at most 25 keys); late invoices update
    their hour. Progress and state live in the checkpoint, so a restart
    continues without double counting.
    """
    result = (
        read_arriving(spark, "invoices", source_dir)
        .groupBy(F.hour("transaction_date").cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("traffic_count"), money_sum("total_amount").alias("revenue_generated"))
    )
    return run(_complete_to_folder(result, out_dir), checkpoint_dir, available_now)


def stream_monthly_revenue(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running invoice count and revenue per calendar month; late invoices add to their own month."""
    result = (
        read_arriving(spark, "invoices", source_dir)
        .groupBy(month_label().alias("month"))
        .agg(F.count(F.lit(1)).alias("invoices"), money_sum("total_amount").alias("revenue"))
    )
    return run(_complete_to_folder(result, out_dir), checkpoint_dir, available_now)


def read_result(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The latest published result, or no rows before the first; other read errors are raised."""
    versioned = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
    try:
        versions = spark.read.schema(versioned).parquet(out_dir)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)
    latest = versions.agg(F.max("version").alias("v")).first()["v"]
    return versions.where(F.col("version") == F.lit(latest)).select(*schema.names)


PEAK_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("traffic_count", T.LongType()),
        T.StructField("revenue_generated", T.DecimalType(38, 2)),
    ]
)
MONTHLY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)
HOURLY_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)


def stream_hourly_revenue_watermark(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly invoice count and revenue, each window emitted once, when it is final.

    Invoices may arrive up to ``lateness`` behind the latest sale time seen;
    later ones are discarded by the watermark, which also bounds the state.
    Windows still open when the input is drained stay unemitted until later
    data moves the watermark past them. Invoices without a time are skipped.
    """
    events = (
        read_arriving(spark, "invoices", source_dir)
        .filter(F.col("transaction_date").isNotNull())
        .withColumn("_event", wall_clock_instant("transaction_date"))
        .withWatermark("_event", lateness)
    )
    windows = events.groupBy(F.window("_event", "1 hour")).agg(
        F.count(F.lit(1)).alias("invoices"), money_sum("total_amount").alias("revenue")
    ).select(
        instant_wall_clock("window.start").alias("window_start"),
        instant_wall_clock("window.end").alias("window_end"),
        "invoices",
        "revenue",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))

    writer = windows.writeStream.outputMode("append").foreachBatch(write_batch)
    return run(writer, checkpoint_dir, available_now)


def read_hourly_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir, HOURLY_WINDOW_SCHEMA)
    return rows if rows is not None else spark.createDataFrame([], HOURLY_WINDOW_SCHEMA)
