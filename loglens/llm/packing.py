"""Pack documents into token sequences of a fixed length with little padding.

Documents keep their order.  Within a stretch of tokens, the places where a
sequence may end are the ends of documents, the ends of sentences and, in
sentences longer than a sequence, some places inside them.  Dynamic programming picks the
ends with the least padding plus penalties for cutting a document; a queue
with rising costs holds the best starts within reach, so the work is linear
in the number of places.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder
from .words import chunks

#: Tokens of padding that a cut between sentences, or inside one, may save at least.
SENTENCE_PENALTY, INNER_PENALTY = 2, 6
#: Inside a sentence that fits no sequence, places to cut lie this many tokens apart; a power of two, so that they fill a sequence.
INNER_STEP = 16
#: Tokens planned at a time; the last sequences of a plan are planned again with what follows.
STRETCH = 1 << 19


def plan_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """Choose where sequences end so that padding plus penalties is least.

    ``places`` are rising token positions, the first of them the start, none
    more than ``length`` after the one before.  Returns the chosen positions,
    the first and the last place among them.
    """
    at, extra = places.tolist(), penalties.tolist()
    back = [0] * len(at)
    queue = deque([(at[0], 0)])  # (cost so far + position, number), rising
    for j in range(1, len(at)):
        here = at[j]
        reach = here - length
        while at[queue[0][1]] < reach:
            queue.popleft()
        best, back[j] = queue[0]
        key = best + length + extra[j]  # cost so far is best + length - here + extra
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = back[j]
    return np.asarray([at[0], *chosen[::-1]])


def cut_places(total: int, documents: np.ndarray, sentences: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, from 0 to ``total``, and the penalty of each."""
    step = min(INNER_STEP, length)
    known = np.unique(np.concatenate([[0, total], documents, sentences]))
    gaps = np.diff(known)
    more = np.where(gaps > length, (gaps - 1) // step, 0)
    inner = np.repeat(known[:-1], more) + step * (1 + np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more))
    places = np.unique(np.concatenate([known, inner]))
    penalties = np.full(len(places), INNER_PENALTY)
    penalties[np.searchsorted(places, known)] = SENTENCE_PENALTY
    penalties[np.searchsorted(places, np.concatenate([[0, total], documents]))] = 0
    return places, penalties


def _closing(start: int, end: int, length: int) -> list[int]:
    """End the last sequences of a stretch at powers of two, which need no padding."""
    cuts = []
    while end - start:
        size = min(length, 1 << ((end - start).bit_length() - 1))
        start += size
        cuts.append(start)
    return cuts


class _Packer:
    """Packs the documents of one task; holds the tokens of a stretch and of the document in hand."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.documents, self.size = [], 0  # (id, ids, tokens already packed, sentence ends)

    def add(self, key, ids: np.ndarray, sentences: np.ndarray) -> None:
        self.documents.append((key, ids, 0, sentences))
        self.size += len(ids)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of the planned sequences; all but the last call leave a few sequences for the next."""
        if not self.size:
            return
        ends = np.cumsum([len(ids) - done for _, ids, done, _ in self.documents])
        begins = ends - [len(ids) - done for _, ids, done, _ in self.documents]
        sentences = [s[s > done] - done + b for (_, _, done, s), b in zip(self.documents, begins)]
        places, penalties = cut_places(int(ends[-1]), ends, np.concatenate(sentences), self.length)
        cuts = plan_cuts(places, penalties, self.length)
        if last:  # what is left after the last full sequence goes to powers of two
            cuts = np.asarray([*cuts[:-1], *_closing(int(cuts[-2]), int(cuts[-1]), self.length)])
        else:
            cuts = cuts[:-3]
        if len(cuts) < 2:
            return
        borders = np.unique(np.concatenate([cuts, ends[ends < cuts[-1]]]))
        owner = np.searchsorted(ends, borders[:-1], "right")
        number = np.searchsorted(cuts, borders[:-1], "right") - 1
        for a, b, d, s in zip(borders[:-1].tolist(), borders[1:].tolist(), owner.tolist(), number.tolist()):
            key, ids, done, _ = self.documents[d]
            start = a - int(begins[d]) + done
            yield key, start, b - a, ids[start : start + b - a].tobytes(), len(ids), self.sequence + s, a - int(cuts[s])
        self.sequence += len(cuts) - 1
        rest = int(np.searchsorted(ends, cuts[-1], "right"))
        kept = self.documents[rest:]
        if kept:
            key, ids, done, s = kept[0]
            kept[0] = (key, ids, done + int(cuts[-1] - begins[rest]), s)
        self.documents, self.size = kept, int(ends[-1] - cuts[-1])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack whole texts into sequences of at most ``length`` tokens, one row for each piece.

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Each token lies in exactly one piece.  Columns: the id,
    ``start`` (the document's tokens before the piece), ``length``, ``ids``
    (the piece's ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.

    Every task packs the rows that it reads, in their order, so nothing is
    shuffled.  Repeated and null ids are packed like others.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches):
        packer = _Packer(length, TaskContext.get().partitionId() << 40)

        def table(last: bool) -> Iterator[pa.RecordBatch]:
            pieces = packer.pack(last)
            while block := [p for _, p in zip(range(4096), pieces)]:
                columns = [pa.array(c, t) for c, t in zip(zip(*block), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

        types = None
        for part in chunks(batches, size=1 << 20):
            types = types or [part.schema.field("id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            ids, at, sentences = encoder(tokenizer).encode(part.column("text"))
            ends = np.searchsorted(sentences, at)
            for n, key in enumerate(part.column("id").to_pylist()):
                own = np.append(ids[at[n] : at[n + 1]], np.uint32(end_id)).astype("<u4")
                inside = sentences[ends[n] : ends[n + 1]] - at[n]
                packer.add(key, own, inside[inside > 0])
            if packer.size >= STRETCH:
                yield from table(last=False)
        yield from table(last=True)

    packed = rows.mapInArrow(pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_column)
