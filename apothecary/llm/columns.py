"""Helpers that keep an input's own columns apart from those a job adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def other_columns(table: DataFrame, replaced: list[str]) -> list[Column]:
    """The table's columns but for those whose names (in any case) a job will give anew."""
    names = {name.lower() for name in replaced}
    return [F.col(quoted(c)) for c in table.columns if c.lower() not in names]


def free_name(table: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the table has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
