"""Near-duplicate documents: a join of texts by the Jaccard similarity of their word n-grams.

Texts are rows and n-grams columns of a sparse 0/1 matrix; its product with its own transpose
counts the n-grams that two texts share. Only entries that can reach the wanted similarity are
computed:

* texts with the same n-grams are one row;
* every row's columns are taken in one order for all, rare ones first. Similar rows must share
  a column among the first few, whose number follows from the row's size, so the product of
  this narrow block yields all candidates. Sizes and places bound the overlap a candidate
  could reach, and those below are discarded;
* every row has an outline: its columns dealt over about as many bits, each telling whether their
  number is odd. Bits that differ between two rows stand for columns that only one of them has,
  which bounds the overlap from above; this discards long texts that share some phrase by chance
  without moving their columns;
* rows already connected through others are not compared again: first every column's rows
  meet one pivot row, then only rows of different components meet.

The overlap of what remains is counted over all columns. The result is exact, save for
collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecary.llm.columns import free_name, other_columns
from apothecary.llm.components import component_labels
from apothecary.llm.shared_tables import written
from apothecary.llm.text_hashes import (
    HashPlaces,
    mix,
    shingles,
    slices_by_size,
    spaced_word_bytes,
    words_of,
)

#: One in so many texts, however many there are, tells which n-grams are frequent.
ORDER_SHARE = 8
#: An n-gram is frequent if so many of them have it: about 32 of all texts.
FREQUENT = 4
#: The most frequent n-grams that are put last at most. Like the order itself this bound affects
#: the work to do, not results.
ORDERED_GRAMS = 1_000_000
#: Rows of a join side that are sent to all tasks at most; beyond, both sides are shuffled.
BROADCAST_ROWS = 1_000_000
#: Sets of a connected group that are compared in one task.
CELL_SETS = 2000
_BATCH_BYTES = 2 << 20


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted different n-grams of each text."""
    grams = shingles(words_of(texts, spaced_word_bytes()), n)
    for i in range(len(texts)):
        own = np.sort(grams.hashes[grams.starts[i] : grams.starts[i + 1]])
        yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


def _set_hash(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].view(np.int64))


def _outline(grams: np.ndarray) -> bytes:
    """For each of about as many bits as there are n-grams, whether an odd number of them fall on it."""
    bits = max(64, 1 << (len(grams).bit_length() - 1)) if len(grams) else 64
    on = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(on.astype(np.uint8), bitorder="little").tobytes()


def _differing_bits(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two outlines differ, the longer one folded to the length of the other."""
    while len(a) != len(b):
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _frequent(documents: DataFrame, text_col: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams found in several texts of a share of the corpus, sorted, and in how many."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "text", _BATCH_BYTES):
                own = np.concatenate([np.zeros(0, np.uint64), *_sets(part.column("text"), n)])
                grams, texts_with = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(texts_with)], names=["gram", "texts"]
                )

    texts = documents.select(F.col(text_col).alias("text"))
    share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ORDER_SHARE)) == 0)
    counts = share.mapInArrow(counted, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    often = counts.where(F.col("texts") >= FREQUENT).orderBy(F.desc("texts"), "gram").limit(ORDERED_GRAMS)
    found = often.toArrow()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["texts"].to_numpy()[order]


def _described(documents: DataFrame, text_col: str, n: int, percent: int) -> DataFrame:
    """Adds to each document the hash, size and outline of its set, and the set's first columns."""
    common, times = _frequent(documents, text_col, n)
    rest = [c for c in documents.columns if c != text_col]
    kinds = dict(documents.dtypes)
    schema = ", ".join(
        [*(f"`{c}` {kinds[c]}" for c in rest), "set long, n_shingles long, outline binary, head array<long>"]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = HashPlaces(common)
        for whole in batches:
            for batch in slices_by_size(whole, text_col, _BATCH_BYTES):
                keys, sizes, outlines, heads = [], [], [], []
                sets = list(_sets(batch.column(text_col), n))
                found = places.of(np.concatenate(sets))
                for own, at in zip(sets, np.split(found, np.cumsum([*map(len, sets)])[:-1]), strict=True):
                    if (at >= 0).any():
                        own = own[np.argsort(np.where(at >= 0, times[at], 0), kind="stable")]
                    keys.append(_set_hash(own) if len(own) else None)
                    sizes.append(len(own))
                    outlines.append(_outline(own))
                    first = len(own) - -(-len(own) * percent // 100) + 1
                    heads.append(own[:first].view(np.int64))
                ends = np.cumsum([0, *map(len, heads)]).astype(np.int32)
                head = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *heads]))
                columns = [batch.column(c) for c in rest]
                yield pa.RecordBatch.from_arrays(
                    [
                        *columns,
                        pa.array(keys, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(outlines, pa.binary()),
                        head,
                    ],
                    names=[*rest, "set", "n_shingles", "outline", "head"],
                )

    return documents.mapInArrow(run, schema)


def _reachable(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets that first meet at these places can be similar enough."""
    most = F.least(a["size"] - a["place"], b["size"] - b["place"])
    return (100 + percent) * most >= percent * (a["size"] + b["size"])


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a["set"], b["set"]).alias("a"), F.greatest(a["set"], b["set"]).alias("b")]


def _cells(pairs: DataFrame) -> DataFrame:
    """Adds to each pair the cell in which it is compared.

    A cell holds the pairs of one connected group of sets. Large groups are cut into stretches
    of sets, and each pair of stretches is a cell of its own, so no cell holds more than about
    twice ``CELL_SETS`` sets.
    """
    groups = component_labels(pairs)
    cuts = groups.groupBy("label").agg(F.ceil(F.count("*") / CELL_SETS).alias("cuts"))
    part = {c: F.pmod(F.xxhash64(c), F.col("cuts")) for c in ("a", "b")}
    return (
        pairs.join(groups.withColumnRenamed("vertex", "a"), "a")
        .join(cuts, "label")
        .select(
            F.xxhash64("label", F.least(*part.values()), F.greatest(*part.values())).alias("cell"), "a", "b"
        )
    )


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted arrays have in common."""
    return int(np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b))


def _compared(pairs: DataFrame, numbers_of: Callable[[DataFrame], DataFrame], similar: Callable) -> DataFrame:
    """Those pairs for which ``similar`` holds, given both sets' sizes and packed numbers.

    ``numbers_of`` takes the sets in question with their cells and adds size and numbers; each
    set goes once to every cell that compares it.
    """
    pairs = written(_cells(pairs), "cells")
    members = pairs.select("cell", F.explode(F.array("a", "b")).alias("set"))
    members = members.groupBy("set").agg(F.collect_set("cell").alias("cells"))

    def compare(sets: pa.Table, pairs: pa.Table) -> pa.Table:
        known = {
            key: (size, np.frombuffer(own.as_py(), dtype=np.uint64))
            for key, size, own in zip(
                sets["set"].to_pylist(), sets["size"].to_pylist(), sets["numbers"], strict=True
            )
        }
        ends = zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True)
        kept = [similar(*known[a], *known[b]) for a, b in ends]
        return pairs.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return written(
        numbers_of(members)
        .select(F.explode("cells").alias("at"), "set", "size", "numbers")
        .groupBy("at")
        .cogroup(pairs.groupBy("cell"))
        .applyInArrow(compare, "a long, b long"),
        "similar",
    )


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs of sets whose full overlap is large enough.

    First the outlines are compared, then the whole sets of the pairs left, built again from one
    text each.
    """

    def outlines(members: DataFrame) -> DataFrame:
        return members.join(classes, "set").select("set", "cells", "size", F.col("outline").alias("numbers"))

    def whole(members: DataFrame) -> DataFrame:
        needed = written(members.join(classes.select("set", "size", "row_key"), "set"), "compared-sets")
        if needed.count() <= BROADCAST_ROWS:
            needed = F.broadcast(needed)

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices_by_size(batch, "text", _BATCH_BYTES):
                    packed = [own.tobytes() for own in _sets(part.column("text"), n)]
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c) for c in ("set", "cells", "size")), pa.array(packed, pa.binary())],
                        names=["set", "cells", "size", "numbers"],
                    )

        found = texts.join(needed, "row_key").select("set", "cells", "size", "text")
        return found.mapInArrow(build, "set long, cells array<long>, size long, numbers binary")

    def enough(shared: int, size_a: int, size_b: int) -> bool:
        return 100 * shared >= percent * (size_a + size_b - shared)

    def may_link(size_a: int, a: np.ndarray, size_b: int, b: np.ndarray) -> bool:
        return enough((size_a + size_b - _differing_bits(a, b)) // 2, size_a, size_b)

    def linked(size_a: int, a: np.ndarray, size_b: int, b: np.ndarray) -> bool:
        return enough(_shared(a, b), size_a, size_b)

    return _compared(_compared(pairs, outlines, may_link), whole, linked)


def near_duplicate_components(
    documents: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    shingle_words: int = 4,
    percent: int = 85,
) -> DataFrame:
    """Groups documents connected by links of similar texts.

    Words are parted by ASCII white space and compared without regard to ASCII case. A text's
    set holds its different runs of ``shingle_words`` words, or all its words as one run if it
    has fewer. Two texts are linked if 100 times the size of their sets' intersection is at
    least ``percent`` times that of the union. Added columns: ``n_shingles`` (the set's size)
    and ``component_id`` (the smallest id reached by links). Texts without words are linked
    with nothing and keep their own id; rows with a null id get the id of their component, if
    it has one. All rows stay; the text column is left out and input columns of the added
    names are replaced.
    """
    ids, key = free_name(documents, "row"), "row_key"
    rest = other_columns(documents, ["n_shingles", "component_id", text_col])
    rows = documents.select(
        F.struct(*rest).alias(ids),
        F.col(id_col).alias("own_id"),
        F.xxhash64(id_col, text_col).alias(key),
        F.col(text_col).alias("text"),
    )
    texts = rows.select(key, "text")
    described = written(_described(rows, "text", shingle_words, percent), "document-sets")
    classes = written(
        described.where(F.col("set").isNotNull())
        .groupBy("set")
        .agg(
            F.first("n_shingles").alias("size"),
            F.first("outline").alias("outline"),
            F.first("head").alias("head"),
            F.min(key).alias(key),
        ),
        "classes",
    )
    index = classes.select("set", "size", F.posexplode("head").alias("place", "gram"))
    shared = index.groupBy("gram").agg(F.count("*").alias("sets")).where(F.col("sets") > 1)
    entry = F.struct("place", "size", "set").alias("entry")
    block = written(index.join(shared.select("gram"), "gram").select("gram", entry), "index-block")

    pivots = block.groupBy("gram").agg(F.min("entry").alias("pivot"))
    met = block.join(pivots, "gram")
    entry, pivot = F.col("entry"), F.col("pivot")
    first_pairs = written(
        met.where((entry["set"] != pivot["set"]) & _reachable(entry, pivot, percent))
        .select(*_pair(entry, pivot))
        .distinct(),
        "pairs",
    )
    first_links = _links(first_pairs, classes, texts, shingle_words, percent)
    labels = component_labels(first_links)

    # Rows of a column that are not in its pivot's component meet all rows outside their own.
    def labelled(table: DataFrame, of: Column, name: str) -> DataFrame:
        named = labels.select(F.col("vertex").alias("v"), F.col("label").alias(name))
        joined = table.join(named, of == F.col("v"), "left").drop("v")
        return joined.withColumn(name, F.coalesce(F.col(name), of))

    entries = written(
        labelled(labelled(met, entry["set"], "part"), pivot["set"], "pivot_part").select(
            "gram", "entry", "part", (F.col("part") != F.col("pivot_part")).alias("apart")
        ),
        "parted-block",
    )
    apart = entries.where("apart").select("gram", F.col("entry").alias("x"), F.col("part").alias("x_part"))
    more = (
        apart.join(entries, "gram")
        .where((F.col("x_part") != F.col("part")) & _reachable(F.col("x"), entry, percent))
        .select(*_pair(F.col("x"), entry))
        .distinct()
        .join(first_pairs, ["a", "b"], "left_anti")
    )
    more_links = _links(written(more, "pairs"), classes, texts, shingle_words, percent)
    labels = component_labels(first_links.union(more_links))

    label = F.coalesce("label", "set")
    placed = described.select(ids, "own_id", "set", "n_shingles").join(
        labels.withColumnRenamed("vertex", "set"), "set", "left"
    )
    placed = placed.withColumn("group", label)
    least = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("own_id").alias("least_id"))
    return placed.join(least, "group", "left").select(
        f"{ids}.*", "n_shingles", F.coalesce("least_id", "own_id").alias("component_id")
    )
