"""Token ids and token counts of whole texts by a public tokenizer file.

For a tokenizer that drops white space and marks word ends, the ids of a text
are those of its words in a row.  So each worker encodes a word once, keeps
its ids, and puts texts together from them.  Other tokenizers encode whole
texts, long ones in pieces cut at a single space between two words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Memory, Words, chunks, distinct, text_bytes

#: Words that a worker remembers before it starts afresh; this bounds its memory, not the input.
REMEMBERED = 2_000_000
#: Words put into one call's text, and characters of a long text encoded at a time.
JOINED, PIECE = 32, 1 << 16

_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one for each worker process."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = WordEncoder(path) if _splits_words(path) else Encoder(path)
    return _encoders[path]


def _splits_words(path: str) -> bool:
    """Whether the tokenizer marks word ends and splits at white space, which it drops."""
    if not path.endswith(".json"):
        return False
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return bool(spec["model"].get("end_of_word_suffix")) and "'Removed'" in repr(spec["pre_tokenizer"])


class Encoder:
    """Ids of whole texts by a ``.json`` file (tokenizers) or a ``.model`` file (sentencepiece)."""

    def __init__(self, path: str):
        if path.endswith(".json"):
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(path)
            self.library.no_truncation()
            self.library.no_padding()
            self.batch = lambda texts: [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
            self.cut = re.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")
        else:
            import sentencepiece

            self.library = sentencepiece.SentencePieceProcessor(model_file=path)
            self.batch = lambda texts: self.library.encode(texts, num_threads=1)
            self.cut = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")

    def pieces(self, text: str) -> Iterator[str]:
        """The text in pieces of about ``PIECE`` characters, cut where no token can lie across."""
        start = 0
        while (cut := self.cut.search(text, start + PIECE)) is not None:
            yield text[start : cut.start()]
            start = cut.end()
        yield text[start:]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the place where each text starts, and the places after sentence ends."""
        ids, at, ends = [], [0], []
        for text in texts.to_pylist():
            size = 0
            for piece in self.batch(list(self.pieces(text or ""))):
                ids.append(np.asarray(piece, np.uint32))
                size += len(piece)
                ends.append(at[-1] + size)
            at.append(at[-1] + size)
        return np.concatenate([*ids, np.zeros(0, np.uint32)]), np.asarray(at), np.asarray(ends, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.diff(self.encode(texts)[1])


class WordEncoder(Encoder):
    """Remembers the ids of each word; ``places`` say where in ``pool`` they lie."""

    def __init__(self, path: str):
        super().__init__(path)
        self.memory = Memory(REMEMBERED)
        self.forget()

    def forget(self) -> None:
        self.memory.clear()
        self.places, self.pool = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _words(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of the texts and for each its number among the remembered ones."""
        words = Words(texts, split_stops=True)
        hashes = words.hashes()
        data = words.data
        special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))  # "<|": special strings heed case
        if len(special):
            own = np.unique(np.searchsorted(words.starts, special, "right") - 1)
            hashes[own] = [hash(words.text(i)) & (2**64 - 1) for i in own]
        codes, first = distinct(hashes)
        if self.memory.full(len(first)):
            self.forget()
        slots, fresh = self.memory.find(hashes[first])
        if len(fresh):
            self._learn([words.text(i) for i in first[fresh]])
        return words, slots[codes]

    def _learn(self, words: list[str]) -> None:
        """Encode words, many in one text; a token belongs to the word in which it starts."""
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)]
        ids, sizes = [self.pool], []
        for group, found in zip(groups, self.library.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            starts = np.cumsum([0, *(len(w) + 1 for w in group)])
            owner = np.searchsorted(starts, [a for a, _ in found.offsets], "right") - 1
            ids.append(np.asarray(found.ids, np.uint32))
            sizes.append(np.bincount(owner, minlength=len(group))[: len(group)])
        self.places = np.concatenate([self.places, self.places[-1] + np.cumsum(np.concatenate(sizes))])
        self.pool = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, slots = self._words(texts)
        sizes = self.places[slots + 1] - self.places[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(self.places[slots] - ends[:-1], sizes) + np.arange(ends[-1])]
        closing = np.isin(words.data[words.ends - 1], [33, 46, 63])  # ! . ?
        return ids, ends[words.first], ends[1:][closing]

    def count(self, texts: pa.Array) -> np.ndarray:
        words, slots = self._words(texts)
        ends = np.concatenate([[0], np.cumsum(self.places[slots + 1] - self.places[slots])])
        return np.diff(ends[words.first])


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of UTF-8 bytes and of tokens of every text: columns id, ``n_bytes``, ``n_tokens``.

    ``tokenizer`` is the path of a ``.json`` file for the tokenizers library or
    a ``.model`` file for sentencepiece, readable by every worker.  Only the
    lengths leave the workers.  One row for each input row, repeated and
    null ids included; a null or empty text has no bytes and no tokens.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def lengths(batches):
        for part in chunks(batches):
            _, at = text_bytes(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(at)), pa.array(encoder(tokenizer).count(part.column("text")).astype(np.int64))],
                ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
