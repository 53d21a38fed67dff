"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Distances are worked out along a tree of the distinct parts in lexicographic
order: parts that begin alike share the distance of their common beginning.
Distances, sums and entries are whole numbers, so no result depends on how
the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .saved import saved
from .vectors import longest, scaled, whole_vectors
from .words import beside

SCALE = 4096
#: Vectors with an entry at or beyond this are left out: squared distances would pass 64 bits.
LIMIT = 2.0**15
#: Tree nodes whose distances are held at a time at one depth.
NODES = 1 << 14


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and place within the part."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Digest of all whole numbers in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest entry for each of some sorted parts; the lowest number wins a tie.

    The tree is walked depth first, a run of neighbouring nodes at a time, so
    memory depends on its depth and not on the number of parts.
    """
    depth = parts.shape[1]
    begins = np.ones(parts.shape, bool)  # whether a part's beginning up to this place differs from the part before
    begins[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    number = np.cumsum(begins, axis=0) - 1
    rows = [np.flatnonzero(begins[:, d]) for d in range(depth)]
    above = [np.zeros(len(rows[0]), np.int64), *(number[rows[d], d - 1] for d in range(1, depth))]
    found, distance = np.empty((2, len(rows[-1])), np.int64)
    todo = [(0, a, min(a + NODES, len(rows[0])), np.zeros((1, len(entries)), np.int64), 0) for a in range(0, len(rows[0]), NODES)]
    while todo:
        d, a, b, sums, offset = todo.pop()
        gaps = parts[rows[d][a:b], d, None] - entries[:, d]
        sums = sums[above[d][a:b] - offset] + gaps * gaps
        if d == depth - 1:
            found[a:b], distance[a:b] = sums.argmin(axis=1), sums.min(axis=1)
            continue
        first, last = np.searchsorted(above[d + 1], [a, b])
        todo += [(d + 1, at, min(at + NODES, last), sums, a) for at in range(first, last, NODES)]
    return found[number[:, -1]], distance[number[:, -1]]


def _sums(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many parts each entry gets in a task, and their sums by place."""
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for batch in batches:
        position, times = (batch.column(c).to_numpy() for c in ("position", "times"))
        parts = scaled(batch.column("part"), books.shape[2], 1)
        for p in np.unique(position):
            here = position == p
            found, _ = nearest(parts[here], books[p])
            np.add.at(totals[p], found, times[here, None] * np.pad(parts[here], ((0, 0), (0, 1)), constant_values=1))
    position, entry, place = (pa.array(i.ravel(), pa.int32()) for i in np.indices(totals.shape))
    yield pa.RecordBatch.from_arrays([position, entry, place, pa.array(totals.ravel())], ["position", "entry", "place", "total"])


def learn_codebooks(frame: DataFrame, key: str = "vec_id", column: str = "embedding",
                    parts: int = 8, size: int = 16, rounds: int = 6) -> Codebooks | None:
    """Learn a codebook for each of some equal parts from all vectors; None if no vector has an entry.

    The vectors with the smallest keys (null last, equal keys by vector) are
    the first entries.  Each round moves the entries to the mean of the parts
    nearest to them, rounded down; an entry without parts stays.  Null
    vectors and those with null, non-finite or vast entries don't count.
    Shorter vectors count as filled up with zeros, also to a multiple of the
    number of parts.
    """
    vectors = frame.select(F.col(f"`{key}`").alias("key"), F.col(f"`{column}`").cast("array<double>").alias("embedding"))
    vectors = whole_vectors(vectors, "embedding", LIMIT)
    width = -(-longest(vectors, "embedding") // parts)
    if not width:
        return None
    start = vectors.orderBy(F.col("key").asc_nulls_last(), "embedding").limit(size).select("embedding").toArrow()
    first = scaled(start.column(0).combine_chunks(), parts * width, SCALE)
    books = np.ascontiguousarray(first.reshape(len(first), parts, width).swapaxes(0, 1))

    whole = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("int"))
    whole = F.concat(whole, F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("embedding")))
    cut = F.posexplode(F.array(*[F.slice("whole", p * width + 1, width) for p in range(parts)])).alias("position", "part")
    distinct = vectors.select(whole.alias("whole")).select(cut).groupBy("position", "part").agg(F.count("*").alias("times"))
    distinct = saved(distinct.sortWithinPartitions("position", "part"), "vector-parts")
    for _ in range(rounds):
        sums = distinct.mapInArrow(lambda batches: _sums(batches, books), "position int, entry int, place int, total long")
        sums = sums.groupBy("position", "entry", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")))
        totals = np.zeros((*books.shape[:2], width + 1), object)
        for position, entry, place, total in sums.collect():
            totals[position, entry, place] = int(total)
        times = totals[:, :, -1:]
        books = np.where(times > 0, totals[:, :, :-1] // np.maximum(times, 1), books).astype(np.int64)
    return Codebooks(books)


def encode_vectors(frame: DataFrame, model: Codebooks | None, column: str = "embedding") -> DataFrame:
    """Add ``code`` (two hexadecimal digits a part) and ``error`` (squared distance) to all rows whose vector counts.

    Columns with these names are replaced, all others stay as they are.
    """
    vectors = whole_vectors(frame.drop("code", "error"), column, LIMIT)
    if model is None:
        return vectors.limit(0).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")})
    rows, restored = beside(vectors, column)
    books = model.entries

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = scaled(batch.column("text"), model.width, SCALE).reshape(batch.num_rows, len(books), -1)
            codes, errors = np.empty(whole.shape[:2], np.uint8), np.zeros(len(whole), np.int64)
            for p, entries in enumerate(books):
                order = np.lexsort(whole[:, p, ::-1].T)
                codes[order, p], distance = nearest(whole[order, p], entries)
                errors[order] += distance
            names = [row.tobytes().hex() for row in codes]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(errors)], [*batch.schema.names, "code", "error"])

    schema = StructType([*rows.schema, StructField("code", StringType()), StructField("error", LongType())])
    return rows.mapInArrow(apply, schema).select(*restored, "code", "error")


def with_group_error(encoded: DataFrame, group: str) -> DataFrame:
    """Add ``<group>_error``, the error summed over all rows of the same group; nulls form one group."""
    totals = encoded.groupBy(F.col(f"`{group}`").alias("__group")).agg(F.sum("error").alias(f"{group}_error"))
    return encoded.join(totals, F.col(f"`{group}`").eqNullSafe(F.col("__group"))).drop("__group")
