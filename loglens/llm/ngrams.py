"""Interpolated modified Kneser-Ney models of word triples, counted by Spark and mapped into memory by workers.

Spark first numbers all words, then counts the triples in as many shards as it
shuffles to; triples with the same first two words share a shard.  The pairs'
and words' own counts, of what they follow, come from the triples.  Each shard
becomes one file of sorted arrays a level in the shared folder.  Workers map
these files, which costs no memory of their own, and look up whole chunks of
text at once.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import run_dir

from .words import Words, chunks, distinct, mix, sums_by_text

#: Stands for the end of a text among the hashes of words.
END = np.uint64(0x13198A2E03707344)
#: Numbers of the places before a text's first word and of words that the training texts don't hold; others count from 1.
START, UNKNOWN = np.uint32(0), np.uint32(2**32 - 1)
#: Tokens that a counting task holds before it hands their counts on.
HELD = 1 << 22
HALF = np.uint64(32)
WORD_BLOCKS = "shard int, keys binary, counts binary"
BLOCKS = "shard int, level int, contexts binary, words binary, counts binary"
TOTALS, ORDER = 0, 3
#: Contexts with at most this many different words after them store no sums; readers add them up.
FEW = 15
#: Counts from here on are kept apart, so that all others take one byte.
LARGE = 255


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and end, and where each text starts."""
    first = words.first + np.arange(len(words.first))
    every = np.empty(first[-1], np.uint64)
    inside = np.ones(len(every), bool)
    inside[first[1:] - 1] = False
    every[~inside] = END
    every[inside] = words.hashes()
    return every, first


def contexts(numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and the two words before it in one number."""
    before = np.empty(len(numbers), np.uint64)
    before[1:] = numbers[:-1]
    before[first[:-1]] = START
    farther = np.empty_like(before)
    farther[1:] = before[:-1]
    farther[first[:-1]] = START
    return before, farther << HALF | before


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((mix(keys) >> HALF) * np.uint64(shards) >> HALF).astype(np.uint16 if shards < 1 << 16 else np.uint32)


def tally(keys: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The different rows of some columns in order, the last column first, and the sum of each one's counts (1 by default)."""
    order = np.lexsort(keys) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    keys = [k[order] for k in keys]
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    begins = np.flatnonzero(fresh)
    if counts is None:
        sums = np.diff(np.append(begins, len(order)))
    else:
        sums = np.add.reduceat(counts[order].astype(np.uint64), begins) if len(begins) else counts
    return *(k[begins] for k in keys), _narrow(sums)


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _packed(values: np.ndarray) -> bytes:
    """The values' width and number, then all first bytes, all second bytes and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return np.array([values.itemsize, len(values)], np.int64).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(parts: pa.ChunkedArray, kind: type, steps: bool = False) -> np.ndarray:
    """All values in a row, at least as wide as ``kind``; ``steps`` adds up the differences in each part."""
    out = [np.zeros(0, kind)]
    for part in parts:
        if len(data := part.as_buffer()):
            width, size = np.frombuffer(data[:16], np.int64).tolist()
            planes = np.frombuffer(pa.decompress(data[16:], width * size, "zstd"), np.uint8)
            values = planes.reshape(width, size).T.copy().view(f"u{width}")[:, 0]
            out.append(np.cumsum(values) if steps else values)
    return np.concatenate(out)


def _rows(names: str, shards: list[int], *columns: list) -> pa.RecordBatch:
    kinds = [pa.int32() if " int" in n else pa.binary() for n in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((shards, *columns), kinds)], [n.split()[0] for n in names.split(", ")])


def blocks(level: int, context: np.ndarray, word: np.ndarray, counts: np.ndarray | None, shards: int) -> pa.RecordBatch:
    """Counts of words after contexts, as one row for each shard that gets some; of the contexts it has the differences."""
    word, context, shard, counts = tally([word, context, shard_of(context, shards)], counts)
    at = np.searchsorted(shard, np.arange(shards + 1))
    full = np.flatnonzero(np.diff(at)).tolist()
    steps = [_packed(np.diff(context[at[i] : at[i + 1]], prepend=np.uint64(0))) for i in full]
    return _rows(BLOCKS, full, [level] * len(full), steps, *([_packed(x[at[i] : at[i + 1]]) for i in full] for x in (word, counts)))


def _save(uri: str, arrays: list[np.ndarray]) -> None:
    """Write arrays to one file; a repeated task puts the same content in its place."""
    system, path = fs.FileSystem.from_uri(uri)
    draft = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(np.array([len(arrays), *(n for a in arrays for n in (a.nbytes, a.itemsize))], np.uint64).tobytes())
        for a in arrays:
            out.write(np.ascontiguousarray(a).tobytes() + bytes(-a.nbytes % 8))
    system.move(draft, path)


def _load(uri: str) -> list[np.ndarray]:
    """Map a file's arrays; a file that is not on a mounted disk goes through an unnamed local one."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
            while part := source.read(1 << 22):
                copy.write(part)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    at = 8 + 16 * int(data[:8].view(np.uint64)[0])
    out = []
    for size, width in data[8:at].view(np.uint64).astype(int).reshape(-1, 2).tolist():
        out.append(np.asarray(data[at : at + size]).view(f"u{width}"))
        at += size + -size % 8
    return out


class _Vocabulary:
    """The numbers and counts of all words, by their hashes."""

    def __init__(self, folder: str, sizes: list[int]):
        self.files = [_load(f"{folder}/words-{i}") for i in range(len(sizes))]
        self.before = np.concatenate([[0], np.cumsum(sizes)])

    def get(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        numbers, counts = np.full(len(hashes), UNKNOWN), np.zeros(len(hashes), np.int64)
        shard = shard_of(hashes, len(self.files))
        order = np.lexsort([hashes, shard])
        at = np.searchsorted(shard[order], np.arange(len(self.files) + 1))
        for (keys, values), before, a, b in zip(self.files, self.before, at[:-1], at[1:]):
            if b > a and len(keys):
                mine = order[a:b]
                row = np.minimum(np.searchsorted(keys, hashes[mine]), len(keys) - 1)
                found = keys[row] == hashes[mine]
                numbers[mine[found]] = before + row[found] + 1
                counts[mine[found]] = values[row[found]]
        return numbers, counts


def _halve(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each range of rising values, from low to high, the place of the first one that is not less than the wanted one."""
    low, high, left = low.copy(), high.copy(), np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        less = values[middle] < wanted[left]
        low[left[less]] = middle[less] + 1
        high[left[~less]] = middle[~less]
        left = left[low[left] < high[left]]
    return low


class _Keys:
    """Rising contexts in few bytes: their two words without spare bits, cut into 32 upper bits and the rest."""

    def __init__(self, sizes: np.ndarray, upper: np.ndarray, rest: np.ndarray):
        self.bits, self.cut = sizes
        self.upper, self.rest = upper, rest

    @staticmethod
    def arrays(contexts: np.ndarray) -> list[np.ndarray]:
        words = contexts & np.uint64(UNKNOWN)
        bits = np.uint64(int(words.max(initial=0)).bit_length())
        joined = contexts >> HALF << bits | words
        cut = np.uint64(max(int(joined.max(initial=0)).bit_length() - 32, 0))
        return [np.array([bits, cut]), (joined >> cut).astype(np.uint32), _narrow(joined & (np.uint64(1) << cut) - np.uint64(1))]

    def find(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of some contexts are there, as places among them, and the row of each."""
        words = contexts & np.uint64(UNKNOWN)
        joined = contexts >> HALF << self.bits | words
        upper, rest = joined >> self.cut, joined & (np.uint64(1) << self.cut) - np.uint64(1)
        fits = np.flatnonzero((words >> self.bits == 0) & (upper >> HALF == 0))
        upper, rest = upper[fits].astype(np.uint32), rest[fits]
        row = np.searchsorted(self.upper, upper)
        at = np.minimum(row, len(self.upper) - 1)
        further = np.flatnonzero((self.upper[at] == upper) & (self.rest[at] < rest))
        row[further] = _halve(self.rest, rest[further], row[further], np.searchsorted(self.upper, upper[further], "right"))
        row = np.minimum(row, len(self.upper) - 1)
        found = (self.upper[row] == upper) & (self.rest[row] == rest)
        return fits[found], row[found]


class _Numbers:
    """Word numbers as their 16 lower bits and the rest, which takes one byte for up to 16 million different words."""

    def __init__(self, lower: np.ndarray, upper: np.ndarray):
        self.lower, self.upper = lower, upper

    @staticmethod
    def arrays(words: np.ndarray) -> list[np.ndarray]:
        return [words.astype(np.uint16), _narrow(words >> np.uint32(16))]

    def __len__(self) -> int:
        return len(self.lower)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.upper[at].astype(np.uint32) << np.uint32(16) | self.lower[at]


def _few_and_many(context: np.ndarray, word: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The arrays of a shard's file: one table of contexts with few different words after them, and one of the others.

    A table holds the contexts; where each one's words begin, as every 16th
    place and the distances from it, which take a byte for contexts with few words; for contexts with many words the sum of
    their counts and how many are 1 and 2; the words; their counts in a byte;
    and the large counts with their places.
    """
    begins = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(context) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(begins, len(context)))
    out = []
    for chosen in (sizes <= FEW, sizes > FEW):
        rows = np.repeat(chosen, sizes)
        of_word, of_counts = word[rows], counts[rows]
        starts = np.append(0, np.cumsum(sizes[chosen])).astype(np.uint64)
        places = starts[::16]
        sums = [np.zeros(0, np.uint8)] * 3
        if out and len(of_counts):  # the second table
            sums = [_narrow(np.add.reduceat(c.astype(np.uint64), starts[:-1].astype(np.int64))) for c in (of_counts, of_counts == 1, of_counts == 2)]
        large = np.flatnonzero(of_counts >= LARGE)
        out += [*_Keys.arrays(context[begins[chosen]]), places, _narrow(starts - np.repeat(places, 16)[: len(starts)]), *sums, *_Numbers.arrays(of_word),
                np.minimum(of_counts, LARGE).astype(np.uint8), large.astype(np.uint64), of_counts[large].astype(np.uint64)]
    return out


class _Counts:
    """Counts of words after the contexts of one table (see ``_few_and_many``)."""

    def __init__(self, sizes, upper, rest, places, steps, total, once, twice, word_lower, word_upper, small, large, values):
        self.contexts, self.places, self.steps, self.sums = _Keys(sizes, upper, rest), places, steps, (total, once, twice)
        self.words, self.small, self.large, self.values = _Numbers(word_lower, word_upper), small, large, values

    def start(self, row: np.ndarray) -> np.ndarray:
        return self.places[row >> 4].astype(np.int64) + self.steps[row].astype(np.int64)

    def count(self, at: np.ndarray) -> np.ndarray:
        out = self.small[at].astype(np.int64)
        high = np.flatnonzero(out == LARGE)
        out[high] = self.values[np.searchsorted(self.large, at[high].astype(np.uint64))]
        return out

    def fill(self, out: np.ndarray, mine: np.ndarray, context: np.ndarray, word: np.ndarray) -> None:
        """Fill the columns ``mine`` of ``out``, as ``_Level.get`` describes them, where the table has their context."""
        if not len(self.words) or not len(mine):
            return
        found, row = self.contexts.find(context[mine])
        mine = mine[found]
        low, end = self.start(row), self.start(row + 1)
        if len(self.sums[0]):
            out[1:4, mine] = [s[row] for s in self.sums]
        else:
            left = np.arange(len(mine))
            for step in range(FEW):
                left = left[low[left] + step < end[left]]
                if not len(left):
                    break
                counts = self.count(low[left] + step)
                out[1:4, mine[left]] += [counts, counts == 1, counts == 2]
        out[4, mine] = end - low - out[2, mine] - out[3, mine]
        wanted = word[mine]
        low = _halve(self.words, wanted, low, end)
        inside = np.flatnonzero(low < end)
        hit = inside[self.words[low[inside]] == wanted[inside]]
        out[0, mine[hit]] = self.count(low[hit])


class _Level:
    """Counts of words after contexts, spread over the files of all shards."""

    def __init__(self, folder: str, level: int, shards: int):
        files = (_load(f"{folder}/level{level}-{i}") for i in range(shards))
        self.files = [(_Counts(*f[: len(f) // 2]), _Counts(*f[len(f) // 2 :])) for f in files]

    def get(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rows: the count of each word after its context, the context's total, and how many words it has once, twice and more often."""
        out = np.zeros((5, len(word)))
        shard = shard_of(context, len(self.files))
        order = np.argsort(shard, kind="stable")
        at = np.searchsorted(shard[order], np.arange(len(self.files) + 1))
        for tables, a, b in zip(self.files, at[:-1], at[1:]):
            for table in tables:
                table.fill(out, order[a:b], context, word)
        return out


_opened: dict[str, tuple] = {}


def _once(key: str, load) -> tuple:
    """What ``load`` returns, kept by the worker until it needs another model."""
    if key not in _opened:
        _opened.clear()
        _opened[key] = load()
    return _opened[key]


def discounts(counted: np.ndarray) -> np.ndarray:
    """The three discounts of modified Kneser-Ney smoothing, from how many keys were counted once to four times."""
    one, two, three, four = (max(int(n), 1) for n in counted)
    share = one / (one + 2 * two)
    raw = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0.0, *(min(max(d, 0.05), k + 0.95) for k, d in enumerate(raw))])


@dataclass
class NgramModel:
    """A fitted model: the folder with its files, the words of each shard and the totals over all of them.

    ``levels`` holds for words, pairs and triples how many were counted once,
    twice, three times, four times and more than twice, and the sum of all counts.
    """

    folder: str
    sizes: list[int]
    n_tokens: int
    levels: np.ndarray

    @property
    def n_words(self) -> int:
        return sum(self.sizes)

    def _tables(self) -> tuple:
        return _once(self.folder, lambda: (_Vocabulary(self.folder, self.sizes), *(_Level(self.folder, n, len(self.sizes)) for n in range(1, ORDER + 1))))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, log10 probability by single words, and by the model."""
        every, first = tokens(Words(texts))
        return np.diff(first), *(sums_by_text(x, first) for x in self.token_scores(every, first))

    def pair_log_probs(self, before: str, words: list[str | None]) -> np.ndarray:
        """Log10 probability of each word, or of the end (null), after the words ``before`` that begin a text."""
        every, first = tokens(Words(pa.array([f"{before} {w or ''}" for w in words])))
        last = first[1:] - np.where([w is None for w in words], 1, 2)
        return self.token_scores(every, first)[2][last]

    def token_scores(self, every: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: whether it is known, and its log10 probability by itself and after what stands before it."""
        vocabulary, singles, *longer = self._tables()
        kind, at = distinct(every)
        numbers, known = vocabulary.get(every[at])
        base = np.log10((known + 1.0) / (self.n_tokens + self.n_words + 1))
        one, two, _, _, more, total = self.levels[0]
        cut = discounts(self.levels[0, :4])
        follows = singles.get(numbers.astype(np.uint64), np.zeros(len(numbers), np.uint32))[0]
        rest = cut[1:] @ [one, two, more] / total if total else 1.0
        chance = ((follows - cut[np.minimum(follows, 3).astype(int)]) / max(total, 1) + rest / (self.n_words + 1))[kind]
        for level, context, totals in zip(longer, contexts(numbers[kind], first), self.levels[1:]):
            cut = discounts(totals[:4])
            count, total, *kinds = level.get(context, numbers[kind])
            own = count - cut[np.minimum(count, 3).astype(int)]
            chance = np.where(total > 0, (own + cut[1:] @ np.array(kinds) * chance) / np.maximum(total, 1), chance)
        return (known > 0)[kind].astype(np.int64), base[kind], np.log10(chance)


def _number_words(texts: DataFrame, folder: str, shards: int) -> tuple[list[int], int]:
    """Count and store all words; returns how many different ones each shard has, and the number of tokens."""

    def by_shard(keys, counts):
        keys, shard, counts = tally([keys, shard_of(keys, shards)], counts)
        at = np.searchsorted(shard, np.arange(shards + 1))
        full = np.flatnonzero(np.diff(at)).tolist()
        return _rows(WORD_BLOCKS, full, *([_packed(x[at[i] : at[i + 1]]) for i in full] for x in (keys, counts)))

    def count(batches):
        held = nothing = np.zeros(0, np.uint64), np.zeros(0, np.uint8)
        for part in chunks(batches):
            keys, counts = map(np.concatenate, zip(held, tally([tokens(Words(part.column("text")))[0]])))
            held = tally([keys], counts)
            if len(held[0]) > HELD:
                yield by_shard(*held)
                held = nothing
        yield by_shard(*held)

    def store(key, table):
        keys, counts = tally([_unpacked(table["keys"], np.uint64)], _unpacked(table["counts"], np.uint8))
        _save(f"{folder}/words-{key[0].as_py()}", [keys, counts])
        return pa.table([key[:1], pa.array([len(keys)]), pa.array([int(counts.sum(dtype=np.uint64))])], ["shard", "n_words", "n_tokens"])

    empty = texts.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(b"").alias("keys"), F.lit(b"").alias("counts"))
    found = texts.mapInArrow(count, WORD_BLOCKS).unionByName(empty).groupBy("shard").applyInArrow(store, "shard int, n_words long, n_tokens long").collect()
    sizes = [r["n_words"] for r in sorted(found, key=lambda r: r["shard"])]
    if sum(sizes) >= UNKNOWN:
        raise ValueError(f"{sum(sizes)} different words; the model can number {UNKNOWN - 1}")
    return sizes, sum(r["n_tokens"] for r in found)


def fit_ngrams(docs: DataFrame, text_column: str = "text") -> NgramModel:
    """Count the words, word pairs and word triples of whole texts and fit the model.

    A null or empty text is one end.  Words are lower-cased (A-Z).  The number
    of shards is the session's number of shuffle partitions, so raise that for
    a larger corpus.  The texts are read twice.
    """
    spark = docs.sparkSession
    folder, shards = run_dir(spark, "ngrams"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    texts = docs.select(F.col(text_column).alias("text"))
    sizes, n_tokens = _number_words(texts, folder, shards)

    def count(batches):
        vocabulary = _once(f"{folder}/words", lambda: (_Vocabulary(folder, sizes),))[0]
        held = []
        for part in chunks(batches):
            every, first = tokens(Words(part.column("text")))
            kind, at = distinct(every)
            numbers = vocabulary.get(every[at])[0][kind]
            held.append((contexts(numbers, first)[1], numbers))
            if sum(len(n) for _, n in held) > HELD:
                yield blocks(ORDER, *map(np.concatenate, zip(*held)), None, shards)
                held = []
        if held:
            yield blocks(ORDER, *map(np.concatenate, zip(*held)), None, shards)

    def store(level):
        def one_shard(key, table):
            shard, rows = key[0].as_py(), table.filter(pc.equal(table["level"], level))
            word, context, counts = tally([_unpacked(rows["words"], np.uint32), _unpacked(rows["contexts"], np.uint64, steps=True)], _unpacked(rows["counts"], np.uint8))
            _save(f"{folder}/level{level}-{shard}", _few_and_many(context, word, counts))
            totals = np.array([*((counts == k).sum() for k in (1, 2, 3, 4)), (counts > 2).sum(), counts.sum(dtype=np.uint64)], np.uint64)
            out = [_rows(BLOCKS, [shard], [TOTALS], [bytes([level])], [b""], [totals.tobytes()])]
            if level == 3:  # a pair counts once for each word before it; at a text's start, where none is, as often as it occurs
                last = context & np.uint64(UNKNOWN)
                out.append(blocks(2, last, word, np.where(last == START, counts, np.uint8(1)), shards))
            elif level == 2:
                out.append(blocks(1, word.astype(np.uint64), np.zeros_like(word), None, shards))
            return pa.concat_tables([table.filter(pc.equal(table["level"], TOTALS)).select(out[0].schema.names).cast(out[0].schema), pa.Table.from_batches(out)])
        return one_shard

    none = F.lit(b"")
    empty = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(ORDER).alias("level"), none.alias("contexts"), none.alias("words"), none.alias("counts"))
    rows = texts.mapInArrow(count, BLOCKS).unionByName(empty)  # each shard gets its file
    for level in range(ORDER, 0, -1):
        rows = rows.groupBy("shard").applyInArrow(store(level), BLOCKS)
    levels = np.zeros((ORDER, 6))
    for r in rows.select("contexts", "counts").collect():
        levels[r["contexts"][0] - 1] += np.frombuffer(r["counts"], np.uint64)
    return NgramModel(folder, sizes, n_tokens, levels)


def score_texts(docs: DataFrame, model: NgramModel, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every whole text with the model, one row for each input row.

    Columns: the id, the columns to ``keep``, ``n_tokens`` (words and one end),
    ``n_known`` (those that the training texts hold), ``base_score`` (log10
    probability with add-one counts of single words) and ``score`` (log10
    probability under the model).  A null text is empty: one end.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *[c for c in keep if c != "text"])
    names = ["id", *keep, "n_tokens", "n_known", "base_score", "score"]
    kinds = ", ".join(f"`{n}` {rows.schema[n].dataType.simpleString()}" for n in ("id", *keep))

    def score(batches):
        for part in chunks(batches):
            values = model.score(part.column("text"))
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names[: len(keep) + 1]), *map(pa.array, values)], names)

    return rows.mapInArrow(score, f"{kinds}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("id", id_column)
