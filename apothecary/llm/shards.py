"""Splitting a corpus into shards of near equal size by sampled splitters.

Documents are ordered by content and then by id, so copies of a text lie side by side. Keys
drawn in proportion to size give quantile boundaries that cut this order into many ranges;
the exact size of every range then says which ranges a shard takes, and a range that would
overfill its shard is divided inside. Large groups of copies get their shards first, whole, and
the ranges fill the room that is left. Everything runs in DataFrame functions.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apothecary.llm.columns import free_name, other_columns
from apothecary.llm.shared_tables import written

#: Ranges per shard. Shards differ by a range's size at most, or by a document larger than that.
RANGES_PER_SHARD = 64
#: Copies that together take up more than this part of a range are placed as one. There can be
#: no more such groups than ranges divided by this part, so their list is short at every size.
LARGE_GROUP = 1 / 8
#: Expected sampled keys per range; 40 shards draw about 20,000 keys whatever the input.
SAMPLES_PER_RANGE = 8
#: Bytes counted for a document besides its text.
ROW_BYTES = 16


def _boundaries(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Quantiles of keys sampled with a probability proportional to size.

    Whether a key is drawn depends on its own hash alone, so a task that runs again draws
    the same. A boundary within a text's copies moves to their beginning, unless several
    boundaries fall into the same text: then its copies fill whole ranges and are divided.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    drawn = F.pmod(F.xxhash64("tie", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    keys = sorted(
        (r.content, r.tie)
        for r in rows.where(drawn < F.col("size") * (wanted / max(total, 1)))
        .select("content", "tie")
        .distinct()
        .collect()
    )
    cuts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []
    contents = [content for content, _ in cuts]
    lowest = -(1 << 63)
    return [
        cut if contents[max(i - 1, 0) : i + 2].count(cut[0]) > 1 else (cut[0], lowest)
        for i, cut in enumerate(cuts)
    ]


def _range_of(cuts: list[tuple[int, int]]) -> Column:
    """Number of boundaries at or below a row's key, found in two steps of about their root."""
    if not cuts:
        return F.lit(0)

    def literal(keys: list[tuple[int, int]]) -> str:
        return ",".join(f"named_struct('c',{_long(c)},'t',{_long(t)})" for c, t in keys)

    step = int(len(cuts) ** 0.5) + 1
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    heads = F.expr(f"array({literal([g[0] for g in groups])})")
    members = F.expr(f"array({','.join(f'array({literal(g)})' for g in groups)})")
    key = F.struct(F.col("content").alias("c"), F.col("tie").alias("t"))
    group = F.size(F.filter(heads, lambda cut: cut <= key))
    within = F.size(F.filter(F.get(members, group - 1), lambda cut: cut <= key))
    return F.when(group == 0, 0).otherwise((group - 1) * step + within)


def _long(value: int) -> str:
    return "(-9223372036854775807L - 1L)" if value == -(1 << 63) else f"({value}L)"


def _homes(groups: list[tuple[int, int]], shards: int, quota: float) -> tuple[dict[int, int], list[float]]:
    """A shard for each group of copies, and the room left in every shard.

    The largest group goes first, each to the fullest shard that can hold it, so that other
    shards stay empty for a group that needs several. A group that fits nowhere has none.
    """
    left = [(quota, shard) for shard in range(shards)]
    homes = {}
    for size, content in sorted(((n, c) for c, n in groups), reverse=True):
        at = bisect_left(left, (size,))
        if at < shards:
            room, homes[content] = left.pop(at)
            insort(left, (room - size, homes[content]))
    return homes, [room for _, room in sorted((shard, room) for room, shard in left)]


def balanced_shards(
    documents: DataFrame,
    shards: int,
    text_col: str = "text",
    id_col: str = "doc_id",
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Gives every document a shard and a slot in it; shards have near equal bytes.

    Added columns: ``size`` (UTF-8 bytes of the text, none for null, plus 16),
    ``text_crc32`` (unsigned; a null text counts as
    empty), ``shard`` from 0 and ``slot``, gapless
    from 0 within its shard in the order of content and id. Copies of a text share a shard
    unless they exceed the room of every shard. Rows equal in id and text are told apart by an arbitrary
    order. With fewer rows than shards some shards are empty. Input columns of these names
    are replaced.
    """
    text = F.col(text_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    added = ["size", "text_crc32", "shard", "slot"]
    rest = free_name(documents, "rest")
    rows = written(
        documents.select(
            F.struct(*other_columns(documents, [*added, text_col])).alias(rest),
            size.alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
            F.xxhash64(F.col(id_col), text).alias("tie"),
        ),
        "shard-keys",
    )
    total = rows.agg(F.sum("size").alias("n")).first()["n"] or 0
    quota = max(total, 1) / shards
    range_bytes = quota / ranges_per_shard
    copied = rows.groupBy("content").agg(F.sum("size").alias("n"), F.count("*").alias("rows"))
    large = copied.where((F.col("rows") > 1) & (F.col("n") > range_bytes * LARGE_GROUP)).collect()
    homes, room = _homes([(g.content, g.n) for g in large], shards, quota)
    listed = F.lit(json.dumps([{"content": content, "home": home} for content, home in homes.items()]))
    listed = F.from_json(listed, "array<struct<content: bigint, home: int>>")
    at_home = rows.sparkSession.range(1).select(F.inline(listed))
    cuts = _boundaries(rows, total, shards * ranges_per_shard)
    ranged = (
        rows.withColumn("range", _range_of(cuts))
        .join(F.broadcast(at_home), "content", "left")
        .withColumn("loose", F.when(F.col("home").isNull(), F.col("size")).otherwise(0))
    )

    # One small row per range: the driver and a single window task handle only these.
    ranges = ranged.groupBy("range").agg(F.sum("loose").alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("bytes_before"))
    by_key = Window.partitionBy("range").orderBy("content", "tie")
    copies = Window.partitionBy("range", "content")
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.col("bytes_before") + F.sum("loose").over(so_far) - F.col("loose")
    placed = (
        ranged.join(F.broadcast(starts), "range")
        .withColumn("offset", offset)
        .withColumns({"first": F.min("offset").over(copies), "copy_bytes": F.sum("loose").over(copies)})
    )
    middle = F.when(F.col("copy_bytes") <= range_bytes, F.col("first") + F.col("copy_bytes") / 2).otherwise(
        F.col("offset") + F.col("size") / 2
    )
    ends = F.array(*(F.lit(float(end)) for end in list(accumulate(room))[:-1])).cast("array<double>")
    shard = F.coalesce("home", F.size(F.filter(ends, lambda end: end <= F.col("middle"))))
    within = Window.partitionBy("range", "shard").orderBy("content", "tie")
    placed = written(
        placed.withColumn("middle", middle)
        .withColumn("shard", shard.cast("int"))
        .select(rest, "size", "text_crc32", "shard", "range", F.row_number().over(within).alias("row")),
        "shard-places",
    )
    # A range's rows lie in few shards, so this table is about as small as that of the ranges.
    pieces = placed.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("shard", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_slot"))
    return placed.join(F.broadcast(pieces), ["shard", "range"]).select(
        f"{rest}.*", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row") - 1).alias("slot")
    )
