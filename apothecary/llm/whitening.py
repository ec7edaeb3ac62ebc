"""Whitening of embedding vectors along their leading principal components.

Entries are scaled and rounded down to whole numbers, so that sums are exact at any size. The
components come from subspace iteration with a Chebyshev filter: a three-term recurrence over
products of the covariance with a narrow block of vectors damps the unwanted part of the
spectrum, then QR and a Rayleigh-Ritz step sharpen the block, until every residual shows the
components to be right. Each product is one pass of Spark over the vectors; only sums as large
as the block reach the driver, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecary.llm.columns import free_name, other_columns, quoted
from apothecary.llm.shared_tables import written

#: Entries are multiplied by this and rounded down.
SCALE = 64
COMPONENTS = 32
#: Vectors of the block beyond the wanted components; they speed up the last ones.
GUARD = 16
#: Products of the covariance in one filter, and in the estimate of the spectrum's lower end.
DEGREE = 10
LANCZOS_STEPS = 10
#: A component's residual, relative to the largest eigenvalue, at which it is certified.
TOLERANCE = 1e-13
#: Eigenvalues below this share of the largest count as zero: such directions hold no variance.
ZERO = 1e-11
MOST_FILTERS = 500
#: The tasks' partial sums are added up in so many tasks before the driver adds the rest.
SUMMING_TASKS = 8


@dataclass
class Whitener:
    """What ``fit`` learned: exact sums, and unit eigenvectors as columns by falling eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.eigenvalues))


def usable(vector: Column) -> Column:
    """Whether the vector is there, not empty, and all its entries are finite numbers."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def scaled(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A batch of equally long lists as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _blocks(vectors: DataFrame) -> DataFrame:
    """The vectors as blocks of rows, packed in the narrowest integers that hold them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                kind = np.promote_types(np.min_scalar_type(x.min()), np.min_scalar_type(-1 - x.max()))
                packed = {"kind": [kind.str], "width": [x.shape[1]], "data": [x.astype(kind).tobytes()]}
                yield pa.RecordBatch.from_pydict(packed)

    return vectors.mapInArrow(pack, "kind string, width long, data binary")


def _summed(blocks: DataFrame, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of a flat array made from each; one pass of Spark."""

    def terms(frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for frame in frames:
            for kind, width, data in frame.itertuples(index=False):
                yield term(np.frombuffer(data, dtype=kind).reshape(-1, width))

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _total(terms(frames))

    def joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _total(_arrays(row for frame in frames for row in frame.itertuples()))

    parts = blocks.mapInPandas(partial, "kind string, data binary").repartition(SUMMING_TASKS)
    return sum(_arrays(parts.mapInPandas(joined, "kind string, data binary").collect()))


def _arrays(rows) -> Iterator[np.ndarray]:
    return (np.frombuffer(row.data, dtype=row.kind) for row in rows)


def _total(arrays: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield pd.DataFrame({"kind": [total.dtype.str], "data": [total.tobytes()]})


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitener | None:
    """Learns the leading components of all usable vectors, which must be equally long.

    Fewer components come out where the vectors vary in fewer directions, and none where all
    are equal. Without any usable vector the result is None. Repeated rows count each.
    """
    column = F.col(quoted(vector_col))
    blocks = written(_blocks(vectors.where(usable(column)).select(scaled(column))), "vectors")
    widths = [row.width for row in blocks.select("width").distinct().limit(2).collect()]
    if not widths:
        return None
    if len(widths) > 1:
        raise ValueError("the vectors differ in length")
    width = widths[0]

    def count_and_sums(x: np.ndarray) -> np.ndarray:
        return np.r_[len(x), x.sum(axis=0, dtype=np.int64)]

    n, *sums = _summed(blocks, count_and_sums)
    sums = np.array(sums)
    mean = sums / n

    def times_covariance(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ q)).ravel()

        return _summed(blocks, product).reshape(q.shape) / n

    trace = float(_summed(blocks, lambda x: np.square(x - mean).sum(axis=0)).sum() / n)
    found = Whitener(int(n), sums, np.zeros((width, 0)), np.zeros(0), trace)
    if trace > 0:
        found.eigenvalues, found.components = leading_eigenpairs(times_covariance, width, components)

    def moments(x: np.ndarray) -> np.ndarray:
        w = found.whitened(x)
        return np.vstack([w.T @ w, w.sum(axis=0)]).ravel()

    k = len(found.eigenvalues)
    if k:
        sums_of_products = _summed(blocks, moments).reshape(k + 1, k) / n
        centre = sums_of_products[k]
        covariance = sums_of_products[:k] - np.outer(centre, centre)
        found.identity_error = float(np.abs(covariance - np.eye(k)).max())
    return found


def leading_eigenpairs(
    times_matrix: Callable[[np.ndarray], np.ndarray], width: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of a positive semidefinite matrix.

    The matrix is only known by its products. Eigenvalues that count as zero are left out.
    """
    wanted = min(wanted, width)
    draw = np.random.default_rng(1)
    block = np.linalg.qr(draw.standard_normal((width, min(width, wanted + GUARD))))[0]
    lower = _lower_end(times_matrix, draw.standard_normal(width)) if block.shape[1] < width else 0.0
    for _ in range(MOST_FILTERS):
        product = times_matrix(block)
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        real = values[:wanted] > ZERO * values[0]
        residuals = np.linalg.norm(product - block * values, axis=0)[:wanted]
        if np.all(residuals[real] <= TOLERANCE * values[0]):
            return values[:wanted][real], block[:, :wanted][:, real]
        block = np.linalg.qr(_filtered(times_matrix, block, product, lower, values))[0]
    raise ArithmeticError(f"the components were not certified after {MOST_FILTERS} filters")


def _filtered(
    times_matrix: Callable[[np.ndarray], np.ndarray],
    block: np.ndarray,
    product: np.ndarray,
    lower: float,
    values: np.ndarray,
) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times the block.

    The polynomial stays within 1 between the spectrum's lower end and the block's least
    eigenvalue and grows fast above. Terms are scaled by their value at the largest
    eigenvalue, so that none overflows.
    """
    upper = max(values[-1], ZERO * values[0])
    lower = min(lower, 0.99 * upper)
    centre, half = (upper + lower) / 2, (upper - lower) / 2
    first = factor = half / (values[0] - centre)
    before, now = block, (product - centre * block) * (factor / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - factor)
        step = (times_matrix(now) - centre * now) * (2 * following / half)
        before, now = now, step - factor * following * before
        factor = following
    return now


def _lower_end(times_matrix: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> float:
    """A bound near the spectrum's lower end, from a few Lanczos steps; never below 0."""
    basis = [start / np.linalg.norm(start)]
    diagonal, beside = [], []
    for _ in range(min(LANCZOS_STEPS, len(start))):
        ahead = times_matrix(basis[-1][:, None])[:, 0]
        diagonal.append(float(basis[-1] @ ahead))
        for _ in range(2):
            for known in basis:
                ahead = ahead - (known @ ahead) * known
        size = float(np.linalg.norm(ahead))
        beside.append(size)
        if size <= ZERO * max(diagonal):
            break
        basis.append(ahead / size)
    inner = beside[: len(diagonal) - 1]
    values, turn = np.linalg.eigh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, float(values[0] - beside[-1] * abs(turn[-1, 0])))


def whiten(vectors: DataFrame, model: Whitener | None, vector_col: str = "embedding") -> DataFrame:
    """Adds to each usable vector its whitened form and its distance from the mean.

    Columns added: ``whitened`` (array of double, one entry per component) and ``deviation``,
    the exact sum of (n * x - S)^2 over the scaled entries x, with n vectors and their sums S.
    Unusable vectors are left out, and so are all where the model is None. Columns of these
    names in the input are replaced.
    """
    added = ["whitened", "deviation"]
    column = F.col(quoted(vector_col))
    entries = free_name(vectors, "scaled_entries")
    kept = vectors.where(usable(column) if model else F.lit(False)).select(
        *other_columns(vectors, added), scaled(column).alias(entries)
    )
    carried = kept.columns[:-1]
    kinds = dict(kept.dtypes)
    schema = "".join(f"{quoted(c)} {kinds[c]}, " for c in carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(entries))
                w = model.whitened(x)
                starts = np.arange(len(x) + 1, dtype=np.int32) * w.shape[1]
                made = [
                    pa.ListArray.from_arrays(starts, w.ravel()),
                    pa.array(np.square(x).sum(axis=1)),
                    pa.array(x @ model.sums),
                ]
                columns = [batch.column(c) for c in carried] + made
                yield pa.RecordBatch.from_arrays(columns, names=[*carried, "whitened", squares, products])

    squares, products = free_name(kept, "squares"), free_name(kept, "products")
    out = kept.mapInArrow(run, f"{schema}whitened array<double>, {squares} long, {products} long")
    n, sums = (model.n, model.sums) if model else (0, [])
    whole = "decimal(38,0)"
    deviation = (
        F.lit(str(n * n)).cast(whole) * F.col(squares)
        - F.lit(str(2 * n)).cast(whole) * F.col(products)
        + F.lit(str(sum(int(s) ** 2 for s in sums))).cast(whole)
    )
    return out.withColumn("deviation", deviation.cast(whole)).drop(squares, products)
