"""Words of whole Arrow text columns, found and hashed as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters.
Nothing here loops over words in Python, and memory follows the chunk of
text in hand, never the length of a partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes handled at a time; a longer single text is a chunk of its own.
CHUNK_BYTES = 8 << 20
#: Bytes hashed at a time; a longer single word is hashed by a digest.
SPAN = 1 << 16

WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20_240_601)
_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _VALUE[LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWER = np.cumprod(np.full(SPAN + 1, _BASE, np.uint64)) * np.uint64(pow(_BASE, -1, 2**64))
_INVERSE = np.cumprod(np.full(SPAN + 1, pow(_BASE, -1, 2**64), np.uint64)) * np.uint64(_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


class Words:
    """The words of a text column: byte spans in ``data``, and per text the number of its first word."""

    def __init__(self, texts: pa.Array, split_stops: bool = False):
        """``split_stops`` also cuts between an ASCII letter and a full stop or comma."""
        self.data, self.offsets = text_bytes(texts)
        data, inner = self.data, self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        solid = ~WHITE[data]
        cut = np.ones(len(data) + 1, bool)  # cut[i]: no word runs across the place before byte i
        cut[1:-1] = ~(solid[1:] & solid[:-1])
        cut[inner] = True
        if split_stops and len(data):
            stop = np.flatnonzero((data[1:] == 46) | (data[1:] == 44))
            folded = data[stop] | 32
            cut[stop[(folded >= 97) & (folded <= 122)] + 1] = True
        self.starts = np.flatnonzero(solid & cut[:-1])
        self.ends = np.flatnonzero(solid & cut[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` makes A-Z equal to a-z."""
        value = _FOLDED_VALUE if fold_case else _VALUE
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            a = self.starts[i]
            j = int(np.searchsorted(self.ends, a + SPAN, "right"))
            if j <= i:
                word = self.data[a : self.ends[i]]
                word = LOWER[word] if fold_case else word
                out[i] = int.from_bytes(hashlib.blake2b(word.tobytes(), digest_size=8).digest(), "little")
                i += 1
                continue
            b = self.ends[j - 1]
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(value[self.data[a:b]] * _POWER[: b - a], out=sums[1:])
            at = self.starts[i:j] - a
            out[i:j] = mix((sums[self.ends[i:j] - a] - sums[at]) * _INVERSE[at])
            i = j
        return out


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the number of its kind, and for each kind the place of its first value."""
    if not len(hashes):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    coded = pa.array(hashes).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    first = np.empty(len(coded.dictionary), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, whose values start at ``first``."""
    total = np.concatenate([np.zeros(1, values.dtype), values])
    np.cumsum(total, out=total)
    return total[first[1:]] - total[first[:-1]]


def code_points(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of some words in a row, and the place where each word starts."""
    sizes = words.ends[which] - words.starts[which] + 1
    ends = np.cumsum(sizes)
    at = np.repeat(words.starts[which] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    joined = words.data[np.minimum(at, len(words.data) - 1)]
    joined[ends - 1] = 10  # a line feed, which no word holds, ends each word
    points = np.frombuffer(joined.tobytes().decode("utf-8", "replace").lower().encode("utf-32-le"), np.uint32)
    closing = np.flatnonzero(points == 10)
    flat = np.delete(points, closing)
    return flat, np.concatenate([[0], closing - np.arange(len(closing))])


class Memory:
    """Numbers for word hashes in the order of their first appearance, kept by a worker between chunks."""

    def __init__(self, limit: int):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def full(self, more: int) -> bool:
        """Whether ``more`` new words would pass the limit; the caller then clears it and its own values."""
        return len(self.keys) + more > self.limit

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each (distinct) key and the places of those that are new."""
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        fresh = np.flatnonzero(~known)
        numbers = np.empty(len(keys), np.int64)
        numbers[known] = self.numbers[at[known]]
        numbers[fresh] = len(self.keys) + np.arange(len(fresh))
        order = fresh[np.argsort(keys[fresh])]
        self.keys = np.insert(self.keys, at[order], keys[order])
        self.numbers = np.insert(self.numbers, at[order], numbers[order])
        return numbers, fresh


def beside(docs: DataFrame, text_column: str) -> tuple[DataFrame, list[Column]]:
    """The texts as column ``text`` beside all other columns in one, ``row``; and what restores the columns.

    Steps that pass whole rows through Python add their own columns to these
    two, so no name in the rows can clash with theirs.
    """
    others = [c for c in docs.columns if c != text_column]
    packed = F.struct(F.lit(0).alias("c0"), *[F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(others, 1)])
    restored = {c: F.col(f"row.c{n}").alias(c) for n, c in enumerate(others, 1)} | {text_column: F.col("text").alias(text_column)}
    return docs.select(packed.alias("row"), F.col(f"`{text_column}`").alias("text")), [restored[c] for c in docs.columns]
