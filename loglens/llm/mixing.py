"""Mixing the sources of a corpus to target weights.

The texts of a source are laid end to end in an order drawn from a seed and
cut into blocks with equally many words.  Sainte-Laguë apportionment gives
each source its number of blocks and shares that out to the source's shards.
Each shard then takes all its blocks equally often, and some of them, evenly
spread from a drawn start, once more.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a text may be used at most.
MOST = 3
#: Words of a block; a corpus with less than BLOCKS blocks of that size is cut finer.
BLOCK_WORDS = 512
BLOCKS = 10_000
#: Words of a shard, whose texts one task puts in order; a source has at most SHARDS shards.
SHARD_WORDS = 1 << 16
SHARDS = 4096


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> list[float]:
    """Share out the sum of all sizes by repeating weights, to each at most ``most`` times its size."""
    weight = np.resize(np.array(weights, float), len(sizes))
    size = np.array(sizes, float)
    target, full = np.zeros(len(sizes)), size == 0
    while not full.all():
        target = np.where(full, most * size, weight * (size.sum() - most * size[full].sum()) / weight[~full].sum())
        above = ~full & (target > most * size)
        if not above.any():
            break
        full |= above
    return target.tolist()


def apportion(shares: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Sainte-Laguë: give seats one by one to the highest quotient ``share / (2 * seats held + 1)``.

    Nobody gets more than its limit, and the first wins a tie.  The seats that
    everyone is sure of are given at once, so the work grows with the number
    of shares and not with that of the seats.
    """
    held = np.zeros(len(shares), np.int64)
    sure = seats - len(shares) / 2
    if sure > 0 and shares.sum() > 0:
        held = np.minimum(np.floor(shares * sure / shares.sum() + 0.5).astype(np.int64), limits)
    queue = [(-shares[i] / (2 * held[i] + 1), i) for i in np.flatnonzero((held < limits) & (shares > 0))]
    heapq.heapify(queue)
    for _ in range(seats - int(held.sum())):
        if not queue:
            break
        _, i = queue[0]
        held[i] += 1
        if held[i] < limits[i]:
            heapq.heapreplace(queue, (-shares[i] / (2 * held[i] + 1), i))
        else:
            heapq.heappop(queue)
    return held


def _plan(sums: pa.Table, weights: tuple[int, ...], most: int, block: int, seed: int) -> pa.Table:
    """For each source and bucket of texts: its shard, and how the blocks of that shard are taken."""
    names = sorted(set(sums.column("source").to_pylist()), key=lambda s: (s is None, s))
    numbers = {name: i for i, name in enumerate(names)}
    source = np.array([numbers[s] for s in sums.column("source").to_pylist()], np.int64)
    bucket, words = (sums.column(c).to_numpy() for c in ("bucket", "words"))
    sizes = np.zeros(len(names), np.int64)
    np.add.at(sizes, source, words)
    target = np.array(targets(sizes.tolist(), weights, most))

    shards = np.clip(-(-sizes // SHARD_WORDS), 1, SHARDS)
    kinds, shard = np.unique(source * SHARDS + bucket * shards[source] // SHARDS, return_inverse=True)
    owner, length = kinds // SHARDS, np.zeros(len(kinds), np.int64)
    np.add.at(length, shard, words)
    block = int(np.clip(sizes.sum() // BLOCKS, 1, block))
    blocks = np.where(length > 0, np.maximum(1, np.rint(length / block)), 0).astype(np.int64)

    there = np.zeros(len(names), np.int64)
    np.add.at(there, owner, blocks)
    wanted = target * there / np.maximum(sizes, 1)
    quota = np.zeros(len(kinds), np.int64)
    for i, seats in enumerate(apportion(wanted, round(wanted.sum()), most * there)):
        own = owner == i
        quota[own] = apportion(blocks[own].astype(float), int(seats), most * blocks[own])
    start = np.random.default_rng(seed).integers(0, np.maximum(blocks, 1))
    return pa.table({
        "for_source": sums.column("source"), "for_bucket": sums.column("bucket"), "shard": shard,
        "source_size": sizes[source], "target": target[source], "words": length[shard], "block": np.full(len(shard), block),
        "blocks": blocks[shard], "repeats": (quota // np.maximum(blocks, 1))[shard],
        "extra": (quota % np.maximum(blocks, 1))[shard], "first": start[shard]})


#: Spans of a text that lies at words ``from`` to ``till`` of its shard: all of it, and the parts in blocks taken once more.
SPANS = """
concat(
  if(size > 0 and plan.repeats > 0, array(struct(0L as start, size as length, plan.repeats as times)), array()),
  if(size > 0 and plan.extra > 0,
    transform(
      filter(
        sequence(least(from div plan.block, plan.blocks - 1), least((till - 1) div plan.block, plan.blocks - 1)),
        i -> ((i + 1) * plan.extra + plan.first) div plan.blocks > (i * plan.extra + plan.first) div plan.blocks),
      i -> struct(
        greatest(i * plan.block, from) - from as start,
        if(i = plan.blocks - 1, till, least((i + 1) * plan.block, till)) - greatest(i * plan.block, from) as length,
        1L as times)),
    array()))
"""


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST, block: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Add ``mix``: what the mix takes of each text.

    Its fields are ``size`` (words of the text, 0 for null), ``source_size``
    and ``target`` (words of the source, and how many the mix should take of
    it), and ``spans``, an array of ``start``, ``length`` and ``times``: that
    many words from that word on are used so many times.  A column named
    ``mix`` is replaced.

    A null source is one of its own, the last.  The same seed and rows give
    the same mix however the rows are stored.  Texts without words have no
    spans.  At most 4096 sums for each source reach the driver.  ``block`` is
    the greatest number of words in a block.
    """
    kept = [c for c in docs.columns if c != "mix"]
    drawn = F.xxhash64(F.lit(seed), F.col(f"`{key}`").cast("string"), F.col(f"`{text}`"))
    words = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)],
                       F.col(f"`{source}`").alias("source"), drawn.alias("drawn"), words.alias("size"))
    rows = rows.withColumn("bucket", F.shiftright("drawn", 52) + SHARDS // 2)
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")).toArrow()
    plan = docs.sparkSession.createDataFrame(_plan(sums, weights, most, block, seed))
    plan = plan.select("for_source", "for_bucket", F.struct(*plan.columns[2:]).alias("plan"))

    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("for_source")) & (F.col("bucket") == F.col("for_bucket")))
    before = Window.partitionBy("plan.shard").orderBy("drawn", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("till", F.sum("size").over(before)).withColumn("from", F.col("till") - F.col("size"))
    mix = F.struct("size", "plan.source_size", "plan.target", F.expr(SPANS).alias("spans"))
    return rows.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], mix.alias("mix"))


def taken_words(mix: str = "mix") -> Column:
    """How many words the mix takes of a text, repeats counted."""
    return F.aggregate(f"{mix}.spans", F.lit(0).cast("long"), lambda total, span: total + span["length"] * span["times"])


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """One row for each span that the mix takes, its words joined by blanks in place of the whole text.

    A span's ``times`` says how often it is used.  The column ``mix`` goes.
    """
    def piece(words: Column, span: Column) -> Column:
        cut = F.slice(words, span["start"].cast("int") + 1, span["length"].cast("int"))
        return F.struct(F.array_join(cut, " ").alias("words"), span["times"].alias("times"))

    # The outer array has one element, the text's words, so that they are found once and not for each span.
    words = F.array(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(WORD), F.lit(0)))
    pieces = F.flatten(F.transform(words, lambda found: F.transform("mix.spans", lambda span: piece(found, span))))
    rows = mixed.withColumn("piece", F.explode(pieces))
    return rows.withColumns({text: F.col("piece.words"), "times": F.col("piece.times")}).drop("mix", "piece")
