"""Global ranks and running totals without a single-partition window.

A window with ORDER BY and no PARTITION BY moves every row into one task. For
tables that grow with the data (one row per member, per spend value) the
helpers here compute the same numbers in a distributed way:

1. range-partition the rows on the sort key and sort inside each partition;
2. tag each row with ``monotonically_increasing_id``, whose upper bits name
   the partition and whose lower bits count rows in sorted order;
3. checkpoint that result so the tags are fixed, total each partition (one
   small row per partition), turn the totals into offsets and broadcast them;
4. add each partition's offset to a running sum inside the partition.

Ties never straddle a partition boundary wrongly because callers either
order on a unique key or first collapse equal values into one weighted row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Returns the session's checkpoint folder, taking it from ``spark.checkpoint.dir``.

    The folder must be shared storage on a cluster; it is never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; global ordering needs a checkpoint"
        )
    sc.setCheckpointDir(configured)
    return configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the session's checkpoint folder and returns it read back, lineage cut.

    A reliable checkpoint computes its input once to count it and again to
    write the files; keeping the rows in memory (spilling to disk) for the
    moment in between makes that one computation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def ordered_prefix(
    df: DataFrame,
    order: list[Column],
    weight: Column | None = None,
    partitions: int | None = None,
    prefix: str = "_",
) -> DataFrame:
    """Adds running totals of ``weight`` in the total order ``order``.

    Output columns ``{prefix}before`` (sum of weights of all earlier rows),
    ``{prefix}upto`` (the same including this row), ``{prefix}position``
    (0-based row position) and ``{prefix}grand`` (sum of all weights). Rows
    must be totally ordered by ``order`` for the result to be deterministic.
    Weights default to 1 and null weights count as 0.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.coalesce(weight if weight is not None else F.lit(1), F.lit(0))
    tagged = checkpointed(
        df.withColumn(f"{prefix}w", w)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(f"{prefix}mid", F.monotonically_increasing_id())
        .withColumn(f"{prefix}part", F.shiftright(F.col(f"{prefix}mid"), _LOW_BITS))
    )
    part_totals = tagged.groupBy(f"{prefix}part").agg(
        F.sum(f"{prefix}w").alias(f"{prefix}pw"), F.count(F.lit(1)).alias(f"{prefix}pn")
    )
    # One row per partition: a bounded table, so a single-partition window is cheap.
    all_parts = Window.orderBy(f"{prefix}part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    everything = Window.partitionBy()
    offsets = part_totals.select(
        f"{prefix}part",
        (F.sum(f"{prefix}pw").over(all_parts) - F.col(f"{prefix}pw")).alias(f"{prefix}woff"),
        (F.sum(f"{prefix}pn").over(all_parts) - F.col(f"{prefix}pn")).alias(f"{prefix}noff"),
        F.sum(f"{prefix}pw").over(everything).alias(f"{prefix}grand"),
    )
    in_part = Window.partitionBy(f"{prefix}part").orderBy(f"{prefix}mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_mask = (1 << _LOW_BITS) - 1
    out = (
        tagged.withColumn(f"{prefix}local_w", F.sum(f"{prefix}w").over(in_part))
        .join(F.broadcast(offsets), f"{prefix}part", "inner")
        .withColumn(f"{prefix}upto", F.col(f"{prefix}woff") + F.col(f"{prefix}local_w"))
        .withColumn(f"{prefix}before", F.col(f"{prefix}upto") - F.col(f"{prefix}w"))
        .withColumn(
            f"{prefix}position",
            F.col(f"{prefix}noff") + F.col(f"{prefix}mid").bitwiseAND(F.lit(local_mask)),
        )
        .drop(f"{prefix}mid", f"{prefix}part", f"{prefix}local_w", f"{prefix}woff", f"{prefix}noff", f"{prefix}w")
    )
    return out


def rank_desc(df: DataFrame, value: str, rank_col: str, partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` = RANK() OVER (ORDER BY value DESC NULLS LAST) without one-task windows.

    Equal values are first collapsed into one weighted row, so a value shared
    by many rows is one row in the ordering step; ranks are then joined back.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = ordered_prefix(
        counts, [F.col(value).desc_nulls_last()], F.col("_cnt"), partitions, prefix="_r"
    ).select(F.col(value), (F.col("_rbefore") + 1).cast("int").alias(rank_col))
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "inner").drop(ranked[value])


def dense_rank_desc(
    df: DataFrame, value: str, rank_col: str, partitions: int | None = None
) -> DataFrame:
    """Adds ``rank_col`` = DENSE_RANK() OVER (ORDER BY value DESC NULLS LAST), distributed."""
    distinct = df.select(value).distinct()
    ranked = ordered_prefix(
        distinct, [F.col(value).desc_nulls_last()], None, partitions, prefix="_r"
    ).select(F.col(value), (F.col("_rposition") + 1).cast("int").alias(rank_col))
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "inner").drop(ranked[value])
