"""Find benchmark passages in texts, also when some letters differ.

A text that holds a passage with at most ``k`` edits shares many of its
``Q``-letter grams with it, on nearly the same diagonal.  So shared grams are
counted in overlapping bands of diagonals, bands with fewer than the least
possible number are dropped, and the rest are aligned letter by letter within
their band.  Case, spaces and punctuation don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LOWER, beside, chunks, text_bytes

#: Letters of a gram, and edits allowed for each letter of a passage.
Q, EDITS = 8, 0.1
#: Letters of a gram for short passages whose allowed edits can touch every gram of ``Q`` letters.
SHORT_Q = 5
#: Letters of passages that are searched for in one pass over the texts; more take more passes.
PASS_LETTERS = 20_000_000
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

COUNTED = np.arange(256) >= 128
COUNTED[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters and digits of all texts in a row, where each text starts, and the byte that each comes from."""
    data, at = text_bytes(texts)
    place = np.flatnonzero(COUNTED[data])
    return LOWER[data[place]], np.searchsorted(place, at), place


def grams(kept: np.ndarray, q: int = Q) -> np.ndarray:
    """The ``q`` letters (8 at most) from each place on as one number."""
    padded = np.concatenate([kept, np.zeros(8 - q, np.uint8)]) if q < 8 else np.ascontiguousarray(kept)
    codes = np.ndarray((max(len(kept) - q + 1, 0),), "<u8", padded, 0, (1,))
    return codes & np.uint64((1 << 8 * q) - 1) if q < 8 else codes


def shared_grams(size: int | np.ndarray, q: int) -> int | np.ndarray:
    """Grams that a passage shares at least with a copy that has all its allowed edits."""
    return size + 1 - q - (np.asarray(size) * EDITS).astype(np.int64) * q


class Passages:
    """Passages to search for, with an index of their grams."""

    def __init__(self, ids: list, texts: list[str], q: int = Q):
        self.ids, self.q = ids, q
        self.letters, self.first, _ = letters(pa.array(texts, pa.string()))
        self.sizes = np.diff(self.first)
        self.edits = (self.sizes * EDITS).astype(np.int64)
        self.least = np.maximum(shared_grams(self.sizes, q), 1)
        codes = grams(self.letters, q)
        owner = np.searchsorted(self.first, np.arange(len(codes)), "right") - 1
        inside = np.flatnonzero(np.arange(len(codes)) + q <= self.first[owner + 1])
        order = inside[np.argsort(codes[inside], kind="stable")]
        self.codes, begins = np.unique(codes[order], return_index=True)
        self.begins = np.append(begins, len(order))
        self.owner, self.place = owner[order], order - self.first[owner[order]]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.codes * _SPREAD >> np.uint64(64 - _FILTER_BITS)] = True

    def regions(self, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and band number of each band of diagonals with enough shared grams."""
        codes = grams(kept, self.q)
        at = np.flatnonzero(self.filter[codes * _SPREAD >> np.uint64(64 - _FILTER_BITS)]) if len(self.codes) else np.zeros(0, np.int64)
        row = np.minimum(np.searchsorted(self.codes, codes[at]), max(len(self.codes) - 1, 0))
        same = self.codes[row] == codes[at]
        at, row = at[same], row[same]
        many = self.begins[row + 1] - self.begins[row]
        posting = np.repeat(self.begins[row] - np.cumsum(many) + many, many) + np.arange(many.sum())
        owner = self.owner[posting]
        diagonal = np.repeat(at, many) - self.place[posting] + self.sizes[owner]  # never negative
        band = diagonal // (self.edits[owner] + 1)
        keys, counts = np.unique(np.concatenate([owner << 40 | band + 1, owner << 40 | band]), return_counts=True)  # band b also covers b - 1
        keys = keys[counts >= self.least[keys >> 40]]
        return keys >> 40, (keys & (1 << 40) - 1) - 1

    def align(self, kept: np.ndarray, first: np.ndarray, passage: np.ndarray, band: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, passage, first and last letter (exclusive) and edits of each region that holds its passage."""
        size, edits = self.sizes[passage], self.edits[passage]
        low = band * (edits + 1) - size  # the place in the texts of the passage's first letter, on the band's first diagonal
        text = np.clip(np.searchsorted(first, np.clip(low + edits + size // 2, 0, len(kept) - 1), "right") - 1, 0, len(first) - 2)
        width = int(2 * (edits.max() + 1))
        across = np.arange(width)
        unit, far = 1 << 12, 1 << 28  # a cell is the number of edits and, in its low bits, the diagonal it began on
        cells = np.where(across < 2 * (edits + 1)[:, None], across, far)
        closed, done = cells.copy(), np.zeros(len(passage), bool)
        for i in range(int(size.max())):
            place = low[:, None] + across + i
            outside = (place < first[text][:, None]) | (place >= first[text + 1][:, None])
            here = kept[np.clip(place, 0, len(kept) - 1)]
            wanted = self.letters[np.minimum(self.first[passage] + i, len(self.letters) - 1)]
            step = cells + unit * (outside | (here != wanted[:, None]))
            step[:, :-1] = np.minimum(step[:, :-1], cells[:, 1:] + unit)
            step = np.minimum.accumulate(step - across * unit, axis=1) + across * unit
            cells = np.where(across < 2 * (edits + 1)[:, None], step, far)
            closed[size == i + 1] = cells[size == i + 1]
        best = closed.argmin(axis=1)
        value = closed[np.arange(len(best)), best]
        done = value >> 12 <= edits
        for r in np.flatnonzero(done).tolist():
            begin = int(low[r] + (value[r] & unit - 1))
            yield int(text[r]), int(passage[r]), max(begin, int(first[text[r]])), min(int(low[r] + best[r] + size[r]), int(first[text[r] + 1])), int(value[r] >> 12)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Text, passage, first and last byte (exclusive) within the text, and edits, of every place that holds a passage."""
        kept, first, place = letters(texts)
        passage, band = self.regions(kept)
        if not len(passage):
            return []
        _, offsets = text_bytes(texts)
        taken: dict[tuple[int, int], list[tuple[int, int]]] = {}
        out = []
        for text, item, begin, end, edits in sorted(self.align(kept, first, passage, band), key=lambda x: (x[4], x)):
            spans = taken.setdefault((text, item), [])
            if end > begin and all(end <= a or begin >= b for a, b in spans):
                spans.append((begin, end))
                out.append((text, item, int(place[begin] - offsets[text]), int(place[end - 1] + 1 - offsets[text]), edits))
        return sorted(out)


def _passes(items: DataFrame, id_column: str, text_column: str) -> Iterator[Passages]:
    """The passages in blocks of bounded size, short ones apart; those with fewer than Q letters are too short to tell a copy."""
    rows = items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null").distinct()
    blocks = {Q: ([], [], 0), SHORT_Q: ([], [], 0)}
    for row in rows.toLocalIterator():
        size = len(letters(pa.array([row["text"]]))[0])
        if size < Q:
            continue
        q = Q if shared_grams(size, Q) > 0 else SHORT_Q
        ids, texts, total = blocks[q]
        ids.append(row["id"])
        texts.append(row["text"])
        blocks[q] = ids, texts, total + size
        if total + size > PASS_LETTERS:
            yield Passages(ids, texts, q)
            blocks[q] = [], [], 0
    for q, (ids, texts, _) in blocks.items():
        if ids:
            yield Passages(ids, texts, q)


def find_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Every place in whole texts that holds a passage of ``items`` with at most a tenth of its letters edited.

    Columns: the text's id, the item's id, ``start`` and ``end`` (characters of
    the text, end exclusive) and ``edits``.  Passages with fewer than 8 letters
    or digits are not searched for.  Null and empty texts hold none;
    repeated rows give repeated results; items with equal id and text count once.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema[item_column].dataType.simpleString()}, start long, end long, edits long"

    def search(passages: Passages):
        def run(batches):
            for part in chunks(batches):
                found = passages.find(part.column("text"))
                if not found:
                    continue
                at = [f[0] for f in found]
                size = lambda f, end: len(part.column("text")[f[0]].as_py().encode()[: f[end]].decode("utf-8", "ignore"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(at)), pa.array([passages.ids[f[1]] for f in found]), pa.array([size(f, 2) for f in found]),
                     pa.array([size(f, 3) for f in found]), pa.array([f[4] for f in found])], ["id", "item", "start", "end", "edits"])
        return run

    out = None
    for passages in _passes(items, item_column, text_column):
        found = rows.mapInArrow(search(passages), kinds)
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = docs.sparkSession.createDataFrame([], kinds)
    return out.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "start", "end", "edits")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of ``items``, with all their columns."""
    packed, restored = beside(docs, text_column)

    def without(passages: Passages):
        def run(batches):
            for part in chunks(batches):
                clean = np.ones(part.num_rows, bool)
                clean[[f[0] for f in passages.find(part.column("text"))]] = False
                yield part.filter(pa.array(clean))
        return run

    for passages in _passes(items, item_column, text_column):
        packed = packed.mapInArrow(without(passages), packed.schema)
    return packed.select(restored)
