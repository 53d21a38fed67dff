"""Whitening of embeddings from exact whole-number cross-products.

Entries become whole numbers.  The bits of each dimension are laid out in
planes, 64 rows to a machine word.  Ones that two planes share, counted and
weighted by the planes' places, add up to the exact product of two
dimensions.  Tasks return one number for each pair of dimensions, so what
reaches the driver depends on the vectors' length only, and no sum depends on
the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from .vectors import longest, scaled, whole_vectors
from .words import beside

SCALE = 1024
SHIFT = 100_000
#: Vectors with an entry at or beyond this are left out: sums of squares would pass 38 digits.
LIMIT = 2.0**40
#: Rows whose bit planes are compared at a time; their words fit a core's cache.
ROWS = 8192


@dataclass(frozen=True)
class Whitening:
    """Means, principal axes and their shares of the variance, by falling variance."""

    n: int
    sums: list[int]
    axes: np.ndarray  # one column a component, divided by its standard deviation
    explained: list[float]
    identity_error: float


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns, as Python integers."""
    low = x.min(axis=0)
    above = (x - low).astype(np.uint64)
    bits = [int(top).bit_length() for top in above.max(axis=0)]
    words = np.zeros((sum(bits), -(-len(x) // 64) * 8), np.uint8)
    place = np.concatenate([np.arange(b) for b in bits]).astype(np.int64)
    owner = np.repeat(np.arange(len(bits)), bits)
    for bit in range(max(bits)):
        planes = place == bit
        ones = (above[:, owner[planes]] >> np.uint64(bit)).astype(np.uint8) & 1
        packed = np.packbits(ones, axis=0)
        words[planes, : len(packed)] = packed.T
    words = words.view(np.uint64)
    shared = np.zeros((len(words), len(words)), np.int64)
    for plane in range(len(words)):
        shared[plane, plane:] = np.bitwise_count(words[plane] & words[plane:]).sum(axis=1, dtype=np.int64)
    shared += np.triu(shared, 1).T
    exact = np.int64 if 2 * max(bits) + len(x).bit_length() < 63 else object
    weight = np.array([1 << int(p) for p in place], exact)
    weighted = shared.astype(exact) * weight[:, None] * weight
    some = np.unique(owner)
    first = np.searchsorted(owner, some)
    products = np.zeros((len(bits), len(bits)), object)
    products[np.ix_(some, some)] = np.add.reduceat(np.add.reduceat(weighted, first, axis=0), first, axis=1).astype(object)
    sums, low = above.sum(axis=0, dtype=object), low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _scatter(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Sums of products of a task's rows; a last column of ones gives the sums and the number of rows."""
    total = np.zeros((width + 1, width + 1), object)
    for batch in batches:
        x = np.pad(scaled(batch.column("embedding"), width, SCALE) + SHIFT, ((0, 0), (0, 1)), constant_values=1)
        for at in range(0, len(x), ROWS):
            total += cross_products(x[at : at + ROWS])
    i, j = np.triu_indices(width + 1)
    values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
    yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "total"])


def learn_whitening(frame: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn means and principal axes from all vectors; None if no vector has an entry.

    Null vectors and those with null, non-finite or vast entries don't count.
    Vectors shorter than the longest count as filled up with zeros, and
    repeated rows count each time.  An axis without variance is no component.
    """
    vectors = whole_vectors(frame.select(F.col(f"`{column}`").alias("embedding")), "embedding", LIMIT)
    width = longest(vectors, "embedding")
    if not width:
        return None
    parts = vectors.mapInArrow(lambda batches: _scatter(batches, width), "i int, j int, total decimal(38,0)")
    products = np.zeros((width + 1, width + 1), object)
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).collect():
        products[i, j] = products[j, i] = int(total)
    n, sums = products[width, width], products[width, :width]
    centred = n * products[:width, :width] - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred])
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > variances.max() * width * np.finfo(float).eps]
    axes = axes[:, order] / np.sqrt(variances[order])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(order))).max(initial=0.0)
    return Whitening(n, list(sums), axes, list(variances[order] / np.trace(covariance)), float(error))


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Exact sum of ``(n * x - sum)^2`` over the dimensions; null where it passes 64 bits."""
    wrapped = np.array([((s + 2**63) % 2**64) - 2**63 for s in model.sums], np.int64)
    from_sum = x * np.int64(model.n) - wrapped  # may wrap around, which the final sum undoes if it fits
    roughly = ((x.astype(float) * model.n - np.array(model.sums, float)) ** 2).sum(axis=1)
    return pa.array((from_sum * from_sum).sum(axis=1), mask=roughly >= 2.0**63)


def whiten(frame: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one double a component) and ``deviation`` to all rows whose vector counts.

    The deviation is the exact sum of ``(n * x - sum of x)^2`` over the
    dimensions, null if it doesn't fit a long.  Columns with these names are
    replaced, all others stay as they are.
    """
    names = ("whitened", "deviation")
    vectors = whole_vectors(frame.drop(*names), column, LIMIT)
    if model is None:
        return vectors.limit(0).withColumns({names[0]: F.array().cast("array<double>"), names[1]: F.lit(0).cast("long")})
    rows, restored = beside(vectors, column)
    width, mean = len(model.sums), np.array([s / model.n for s in model.sums])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(batch.column("text"), width, SCALE) + SHIFT
            projected = (x - mean) @ model.axes
            ends = np.arange(len(x) + 1, dtype=np.int32) * projected.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(projected.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened, _deviations(x, model)], [*batch.schema.names, *names])

    added = [StructField(names[0], ArrayType(DoubleType())), StructField(names[1], LongType())]
    return rows.mapInArrow(apply, StructType([*rows.schema, *added])).select(*restored, *names)
