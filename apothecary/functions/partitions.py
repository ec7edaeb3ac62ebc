"""Shuffles into partitions that stay small however large a table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task may hold in a hash table or sort at once.
ROWS_PER_PART = 250_000


def parts_for(table: DataFrame) -> int:
    """Number of partitions in which rows of a table, or a join that keeps its rows, stay small.

    The rows are counted, so pass a stored table, whose files tell their number of rows.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_PART))


def distinct_within(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Distinct rows in ``parts`` partitions by ``keys``.

    A plain ``distinct`` first collects the different rows of each file split or merged
    partition, and where few rows repeat that fills the task's memory for nothing. It also leaves
    rows partitioned by all columns; here a join or grouping on ``keys`` needs no further shuffle.
    """
    return rows.repartition(parts, *keys).distinct()
