"""Find groups of nearly equal texts by MinHash and connected components.

Each text becomes a set of word shingles, and many universal hash functions
each keep the least hash of the set.  Texts that agree in a whole band of
these minima are candidates.  Candidates whose minima agree often enough are
compared on their full sets, and links that hold are joined into groups by
alternating large and small stars.

Texts with equal sets are one class with one representative throughout, so
thousands of copies cost no more than one text.  In a bucket of candidates,
each is compared with one hub; only where that leaves several groups are the
texts of different groups compared with each other.  So no link that would
join two groups is missed, and no bucket is expanded into all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saved import saved
from .words import Words, chunks, mix

#: A pair at similarity 0.8 is missed by all bands with a probability of about 3 in a million.
BANDS, BAND_SIZE = 42, 6
#: Candidates go on if their minima agree up to this much less often than texts at the threshold (4 standard deviations).
SLACK = 0.1
#: Rows of a bucket that are compared with each other in one block.
BLOCK = 4096
#: Groups of ids by which texts are picked before a join; this bounds what is broadcast.
ID_GROUPS = 1 << 18

_random = np.random.default_rng(97)
_FACTORS = _random.integers(0, 2**31, BANDS * BAND_SIZE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 2**32, BANDS * BAND_SIZE, dtype=np.uint32)
_ROW = np.uint64(48)  # a shingle's key: 16 bits for its text within the chunk, 48 for its hash


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the different shingles of at most 65,536 texts, and the number of each text.

    A text of fewer than ``size`` words has its whole sequence as one shingle; a
    text without words has none.
    """
    words = Words(texts)
    counts, hashes = words.counts(), words.hashes()
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    left = np.repeat(words.first[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    rolled = np.zeros(len(hashes), np.uint64)
    for ahead in range(size):
        after = np.zeros(len(hashes), np.uint64)
        after[: len(hashes) - ahead] = hashes[ahead:] if ahead else hashes
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + np.where(left > ahead, after, np.uint64(0))
    short = np.repeat(counts < size, counts)
    begins = np.zeros(len(hashes), bool)
    begins[words.first[:-1][counts > 0]] = True
    taken = np.where(short, begins, left >= size)
    keys = np.sort((text[taken] << _ROW) | (mix(rolled[taken]) >> np.uint64(16)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys, np.bincount((keys >> _ROW).astype(np.int64), minlength=len(texts))


def minima(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set that isn't empty, the least value of each hash function [set, function]."""
    values = mix(keys & np.uint64(2**48 - 1)).astype(np.uint32)
    ends = np.cumsum(sizes[sizes > 0])
    begins = ends - sizes[sizes > 0]
    out = np.empty((len(begins), len(_FACTORS)), np.uint32)
    i = 0
    while i < len(begins):  # sets that fit into the processor's cache together
        j = max(i + 1, int(np.searchsorted(ends, begins[i] + (1 << 15), "right")))
        block, at = values[begins[i] : ends[j - 1]], begins[i:j] - begins[i]
        hashed = np.empty_like(block)
        for n, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
            np.multiply(block, factor, out=hashed)
            hashed += term
            out[i:j, n] = np.minimum.reduceat(hashed, at)
        i = j
    return out


def _signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row: id, ``n_shingles``, ``class`` (equal for equal sets), ``bands`` and ``sketch`` (8 bits of each minimum)."""
    kind = docs.schema["id"].dataType.simpleString()

    def sign(batches):
        for part in (p for b in chunks(batches) for p in (b.slice(i, 1 << 15) for i in range(0, b.num_rows, 1 << 15))):
            keys, sizes = shingle_sets(part.column("text"), shingle)
            least = minima(keys, sizes)
            band = np.zeros((len(least), BANDS), np.uint64)
            for n in range(BAND_SIZE):
                band = band * np.uint64(0x9E3779B97F4A7C15) + least[:, n::BAND_SIZE]
            band = mix(band + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)
            begins = (np.cumsum(sizes) - sizes)[sizes > 0]
            spread = mix((keys & np.uint64(2**48 - 1)) + np.uint64(11))
            digest = np.stack([np.add.reduceat(x, begins) if len(begins) else x for x in (spread, mix(spread + np.uint64(5)))], axis=1)
            sketch = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
            full = np.flatnonzero(sizes > 0)
            row = np.full(len(sizes), -1)
            row[full] = np.arange(len(full))
            cells = lambda table: pa.array([table[r].tobytes() if r >= 0 else None for r in row.tolist()], pa.binary())
            offsets = np.concatenate([[0], np.cumsum(np.where(row >= 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), cells(digest), pa.ListArray.from_arrays(pa.array(offsets), pa.array(band.ravel())), cells(sketch)],
                ["id", "n_shingles", "class", "bands", "sketch"])

    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, class binary, bands array<long>, sketch binary")


def _look(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches agree often enough for sets that are ``percent`` per cent alike."""
    kind = pairs.schema["a"].dataType.simpleString()

    def look(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b"))
            yield batch.filter(pa.array((a == b).mean(axis=1) >= percent / 100 - SLACK)).select(["a", "b"])

    a, b = (signed.select(F.col("id").alias(s), F.col("sketch").alias(f"sketch_{s}"), F.col("n_shingles").alias(f"n_{s}")) for s in "ab")
    near = pairs.join(a, "a").join(b, "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return near.select("a", "b", "sketch_a", "sketch_b").mapInArrow(look, f"a {kind}, b {kind}")


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of some ids; a small table of id groups thins them out before the join."""
    group = F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS)).alias("group")
    picked = texts.withColumn("group", group).join(F.broadcast(ids.select(group).distinct()), "group", "left_semi").drop("group")
    return saved(picked.join(ids, "id", "left_semi"), "candidate-texts")


def alike(keys: np.ndarray, sizes: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets x[i], y[i] are at least ``percent`` per cent alike; ``keys`` and ``sizes`` as in ``shingle_sets``."""
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(len(x), bool)
    ends = np.cumsum(sizes[x] + sizes[y])
    i = 0
    while i < len(x):  # pairs whose sets have about two million shingles together
        j = min(max(i + 1, int(np.searchsorted(ends, ends[i] + (1 << 21)))), i + (1 << 16))
        sides = []
        for side in (x[i:j], y[i:j]):
            size = sizes[side]
            at = np.repeat(starts[side] - np.cumsum(size) + size, size) + np.arange(size.sum())
            sides.append(np.repeat(np.arange(j - i, dtype=np.uint64), size) << _ROW | keys[at] & np.uint64(2**48 - 1))
        shared = np.bincount((np.intersect1d(*sides, assume_unique=True) >> _ROW).astype(np.int64), minlength=j - i)
        out[i:j] = 100 * shared >= percent * (sizes[x[i:j]] + sizes[y[i:j]] - shared)
        i = j
    return out


def _links_across(members: DataFrame, signed: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The links (a, b) between texts of a bucket that belong to different groups so far.

    ``members`` has columns bucket, id and part.  A large bucket is cut into
    blocks and each pair of blocks is a task's unit of work, which holds the
    texts and gives out only links that hold.  So neither a task's memory nor
    its output grows with all pairs of a bucket.  A pair is compared on its full
    sets in the first band that it shares.
    """
    kind = members.schema["id"].dataType.simpleString()
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = members.join(sizes, "bucket").join(signed.select("id", "n_shingles", "bands", "sketch"), "id")
    rows = rows.join(_texts_of(members.select("id").distinct(), texts), "id")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("unit"), "id", "bucket", F.xxhash64("part").alias("part"),
                       "n_shingles", "bands", "sketch", "text", (F.col("block") == F.col("other")).alias("home"), "block")

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            units = table["unit"].to_numpy()
            begins = np.flatnonzero(np.concatenate([[True], units[1:] != units[:-1]]))
            held = table.slice(int(begins[-1]))
            yield from links_of(table.slice(0, int(begins[-1])), begins)
        if held is not None:
            yield from links_of(held, np.array([0, held.num_rows]))

    def links_of(table, begins):
        """``begins``: where the units start, and the end of the last."""
        if not table.num_rows:
            return
        part, size, block, home, bucket = (table[c].to_numpy() for c in ("part", "n_shingles", "block", "home", "bucket"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin, end in zip(begins[:-1], begins[1:]):
            step = max(1, (1 << 15) // (end - begin))
            whole = home[begin:end].all()
            for i in range(begin, end, step):
                j = min(i + step, end)
                fits = (part[i:j, None] != part[begin:end]) & (100 * np.minimum(size[i:j, None], size[begin:end]) >= percent * np.maximum(size[i:j, None], size[begin:end]))
                fits &= np.arange(i, j)[:, None] < np.arange(begin, end)
                if not whole:
                    fits &= block[i:j, None] != block[begin:end]
                x, y = (k + start for k, start in zip(np.nonzero(fits), (i, begin)))
                near = (sketch[x] == sketch[y]).mean(axis=1) >= percent / 100 - SLACK
                x, y = x[near], y[near]
                new = bands[x, (bands[x] == bands[y]).argmax(axis=1)] == bucket[x]
                left.append(x[new])
                right.append(y[new])
        x, y = np.concatenate(left), np.concatenate(right)
        used, row = np.unique(np.concatenate([x, y]), return_inverse=True)
        if not len(used):
            return
        keys, sizes = shingle_sets(table["text"].take(pa.array(used)).combine_chunks(), shingle)
        true = alike(keys, sizes, row[: len(x)], row[len(x) :], percent)
        ids = table["id"].combine_chunks()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(side[true])) for side in (x, y)], ["a", "b"])

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, f"a {kind}, b {kind}")


def _confirm(near: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``percent`` per cent alike."""
    kind = near.schema["a"].dataType.simpleString()

    def confirm(batches):
        for batch in batches:
            for part in chunks([batch], "text_a", 2 << 20):
                n = part.num_rows
                keys, sizes = shingle_sets(pa.concat_arrays([part.column("text_a"), part.column("text_b")]), shingle)
                yield part.filter(pa.array(alike(keys, sizes, np.arange(n), np.arange(n, 2 * n), percent))).select(["a", "b"])

    texts = _texts_of(near.select(F.col("a").alias("id")).union(near.select("b")).distinct(), texts)
    a, b = (texts.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
    return near.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, f"a {kind}, b {kind}")


def connected_components(links: DataFrame) -> DataFrame:
    """The least member of each linked id's component: columns ``id`` and ``component``.

    ``links`` has columns a and b.  Each step hangs every id's larger neighbours,
    then its smaller ones, on the smallest; it ends when a step changes nothing.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    mark = None
    while True:
        ways = edges.union(edges.select("b", "a"))
        least = ways.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = saved(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        mark = now


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group whole texts whose shingle sets are at least ``percent`` per cent alike (Jaccard similarity).

    One row for each input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that a chain of links reaches, its own
    included) and ``kept`` (it is that smallest id).  A text without words has
    an empty set and no links.  Rows without an id are neither linked nor
    dropped: their component is null and they are kept.  Rows that share an id
    are one document.  ``percent`` should be 80 or more; below, the bands miss pairs.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = saved(_signatures(texts, shingle), "signatures")
    known = rows.where("id is not null and n_shingles > 0")
    signed = known.groupBy("class").agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")])
    signed = saved(signed, "representatives")  # equal sets have equal bands and sketches

    buckets = signed.select("id", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("bucket", "hub")
    shared = saved(buckets.join(hubs, "bucket"), "buckets")
    spokes = saved(shared.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), "spokes")
    links = saved(_confirm(saved(_look(spokes, signed, percent), "near-spokes"), texts, shingle, percent), "spoke-links")
    groups = connected_components(links)

    placed = shared.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("part"))
    mixed = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("bucket")
    across = saved(placed.join(mixed, "bucket", "left_semi").distinct(), "mixed-buckets")
    more = saved(_links_across(across, signed, texts, shingle, percent), "other-links")
    if more.limit(1).count():
        groups = connected_components(links.union(more))

    of_class = signed.select("class", "id").join(groups, "id", "left").select("class", F.coalesce("component", "id").alias("component"))
    result = rows.select("id", "n_shingles", "class").join(of_class, "class", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_column), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"),
                         (F.col("id").isNull() | (F.col("id") == component)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near duplicates, with all their columns.

    Of rows that share an id one stays; rows without an id all stay.
    """
    kept = near_duplicates(docs, shingle, percent, id_column, text_column).where("kept").select(F.col(id_column).alias("id of a kept text")).where("`id of a kept text` is not null").distinct()
    known = docs.where(F.col(id_column).isNotNull()).join(kept, F.col(id_column) == F.col("id of a kept text"), "left_semi").dropDuplicates([id_column])
    return known.unionByName(docs.where(F.col(id_column).isNull()))
