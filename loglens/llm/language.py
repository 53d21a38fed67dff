"""Predict the language of texts with character language models.

Each language gets an interpolated Kneser-Ney model of the letters in its
words.  The models of all languages share sorted arrays of letter-sequence
hashes; a text gets the language under which its letters have the lowest mean
cross-entropy.  A limit for each language, calibrated on texts that the
counts did not use, tells when even the best language fits badly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import Memory, Words, chunks, code_points, distinct, mix, sums_by_text

#: Letters of a sequence; texts learned from, at most, for each language.
ORDER, TEXTS_PER_LANGUAGE = 4, 3000
#: Share of those texts that calibrates the limits, and the share of them that a limit accepts.
CALIBRATION_SHARE, ACCEPTED = 0.2, 0.995
#: Letters beyond which more text no longer sharpens the score.
SURE_AFTER = 100
REMEMBERED = 1_000_000
START = 2  # a code point that no text is made of stands for the place before a word; 3 ends it

_numbers, _memories = count(), {}


@dataclass
class LanguageModel:
    """Per order: sorted hashes, log probabilities [hash, language]; per context: log weights of the next lower order."""

    languages: list[str]
    hashes: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    log_weights: list[np.ndarray]
    unseen: np.ndarray
    limits: np.ndarray
    key: str = field(default="")

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per letter of each text under each language, and its number of letters."""
        memory, rows = _memories.setdefault(self.key, [Memory(REMEMBERED), np.zeros((0, len(self.languages) + 1), np.float32)])
        words = Words(texts)
        hashes = words.hashes()
        codes, first = distinct(hashes)
        if memory.full(len(first)):
            memory.clear()
            rows = rows[:0]
        numbers, fresh = memory.find(hashes[first])
        rows = np.concatenate([rows, self.word_scores(*code_points(words, first[fresh]))])
        _memories.clear()
        _memories[self.key] = [memory, rows]
        per_word = rows[numbers[codes]].astype(np.float64)
        sums = np.stack([sums_by_text(per_word[:, k], words.first) for k in range(per_word.shape[1])], axis=1)
        return -sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1].astype(np.int64)

    def word_scores(self, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log probability of each word's letters under each language, and how many they are."""
        padded, place, owner, sizes = _padded(points, at)
        scores = np.broadcast_to(self.unseen, (len(place), len(self.languages)))
        for n, (hashes, log_probs) in enumerate(zip(self.hashes, self.log_probs), 1):
            if n > 1:
                found, row = _find(self.contexts[n - 2], sequence_hashes(padded, place - 1, n - 1))
                scores = scores + np.where(found[:, None], self.log_weights[n - 2][row], 0)
            found, row = _find(hashes, sequence_hashes(padded, place, n))
            scores = np.where(found[:, None], log_probs[row], scores)
        out = np.zeros((len(sizes), len(self.languages) + 1), np.float32)
        for k in range(len(self.languages)):
            out[:, k] = np.bincount(owner, scores[:, k], minlength=len(sizes))
        out[:, -1] = sizes
        out[sizes == 0] = 0
        return out


def _padded(points: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words' letters between start and end marks, the places of letters and end marks, and their words."""
    kinds, which = np.unique(points, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in kinds], bool)[which] if len(kinds) else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))[letter]
    sizes = np.bincount(owner, minlength=len(at) - 1)
    starts = np.cumsum(sizes + ORDER) - sizes - 1  # ORDER - 1 start marks stand before the letters
    padded = np.full(int((sizes + ORDER).sum()), START, np.uint32)
    padded[starts + sizes] = START + 1
    own = starts[owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    padded[own] = points[letter]
    place = np.sort(np.concatenate([own, (starts + sizes)[sizes > 0]]))
    return padded, place, np.searchsorted(starts + sizes, place), sizes


def sequence_hashes(padded: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` code points that end at each place."""
    out = np.full(len(place), n, np.uint64)
    for back in range(n - 1, -1, -1):
        out = out * np.uint64(0x9E3779B97F4A7C15) + padded[place - back]
    return mix(out)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[row] == keys, row


def kneser_ney(grams: list[str], languages: np.ndarray, counts: np.ndarray, names: list[str]) -> LanguageModel:
    """Fit the models from the counts of full-length letter sequences of each language."""
    size = len(names)
    frames = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
    model = LanguageModel(names, [], [], [], [], np.zeros(size), np.zeros(size))
    levels, table = [], None
    for n in range(ORDER, 0, -1):  # below the full length, count the different letters before a sequence
        key = sequence_hashes(frames[:, ORDER - n :].ravel(), np.arange(len(frames)) * n + n - 1, n)
        hashes, row = np.unique(key, return_inverse=True)
        table = np.zeros((len(hashes), size))
        if n == ORDER:
            np.add.at(table, (row, languages), counts)
        else:
            longer = np.unique(np.stack([previous[0][previous[1]], languages.astype(np.uint64), row.astype(np.uint64)]), axis=1)
            np.add.at(table, (longer[2].astype(np.int64), longer[1].astype(np.int64)), 1)
        previous = hashes, row
        first = np.zeros(len(hashes), np.int64)
        first[row] = np.arange(len(row))
        levels.append((n, hashes, table, frames[first]))
    lower = None
    for n, hashes, table, shape in reversed(levels):
        context = sequence_hashes(shape[:, ORDER - n : -1].ravel(), np.arange(len(shape)) * (n - 1) + n - 2, n - 1) if n > 1 else np.zeros(len(hashes), np.uint64)
        contexts, row = np.unique(context, return_inverse=True)
        of = lambda values: np.stack([np.bincount(row, values[:, k], len(contexts)) for k in range(size)], axis=1)
        total = of(table)
        with np.errstate(divide="ignore", invalid="ignore"):
            ones, twos, threes, fours = (np.maximum((table == k).sum(0), 1) for k in (1, 2, 3, 4))
            share = ones / (ones + 2 * twos)
            discounts = np.stack([np.clip(k - (k + 1) * share * b / a, 0.1, k - 0.1) for k, a, b in ((1, ones, twos), (2, twos, threes), (3, threes, fours))])
            less = np.select([table == 0, table == 1, table == 2], [np.zeros(size), discounts[0], discounts[1]], discounts[2])
            weight = np.where(total > 0, of(less) / total, 1.0)
            own = np.where(total[row] > 0, (table - less) / total[row], 0)
        if n == 1:
            base = 1 / (len(hashes) + 1)
            model.unseen = np.log(weight[0] * base)
        else:
            base = lower[np.searchsorted(model.hashes[-1], sequence_hashes(shape[:, ORDER - n + 1 :].ravel(), np.arange(len(shape)) * (n - 1) + n - 2, n - 1))]
            model.contexts.append(contexts)
            model.log_weights.append(np.log(weight))
        lower = own + weight[row] * base
        model.hashes.append(hashes)
        model.log_probs.append(np.log(lower))
    return model


def learn_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel | None:
    """Learn from texts whose language is known; rows without text or language teach nothing.

    At most about ``TEXTS_PER_LANGUAGE`` texts of each language are used, chosen
    by a hash of their id, so what reaches the driver has a fixed bound.  None
    if no text with a known language has letters.
    """
    known = docs.select(F.xxhash64(F.col(id_column).cast("string")).alias("draw"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return None
    draw = F.pmod("draw", F.lit(1_000_000))
    share = lambda size: int(1_000_000 * min(1.0, TEXTS_PER_LANGUAGE / size))
    wanted = F.element_at(F.create_map(*[F.lit(x) for n in names for x in (n, share(sizes[n]))]), F.col("lang"))
    chosen = known.where(draw < wanted)
    calibrates = F.pmod(F.xxhash64("draw"), F.lit(100)) < 100 * CALIBRATION_SHARE
    words = (chosen.where(~calibrates | (F.lit(max(sizes.values())) < 10)).select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
             .groupBy("lang", "word").count()
             .select("lang", "count", F.concat(F.lit(chr(START) * (ORDER - 1)), F.regexp_replace("word", r"\P{L}", ""), F.lit(chr(START + 1))).alias("word"))
             .where(F.length("word") > ORDER))
    grams = (words.select("lang", "count", F.explode(_sequences(F.col("word"))).alias("gram"))
             .groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas())
    if not len(grams):
        return None
    model = kneser_ney(grams["gram"].tolist(), np.searchsorted(names, grams["lang"].to_numpy(str)), grams["count"].to_numpy(), names)
    model.key = f"learned-{next(_numbers)}-{hash(tuple(grams['gram'][:1000]))}"
    judged = predict_languages(chosen.where(calibrates).withColumnRenamed("draw", "id"), model, "id").where("n_letters > 0")
    limits = {r["lang_pred"]: r["most"] for r in judged.groupBy("lang_pred").agg(F.percentile_approx("cross_entropy", ACCEPTED).alias("most")).collect()}
    model.limits = np.array([limits.get(n, np.inf) for n in names])
    return model


def _sequences(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(word) - ORDER + 1), lambda i: F.substring(word, i, F.lit(ORDER)))


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text, one row for each input row.

    Columns: the id; ``lang_pred``, ``und`` for a text without letters (null and
    empty ones included); ``score`` from 0 to 1, the model's share of belief in
    that language; ``cross_entropy`` in nats per letter; ``n_letters``, with one
    more for each word's end not counted; ``fits``, false where the
    cross-entropy is above the language's limit.  Ties go to the language that
    sorts first.  Without a model every text is ``und`` and has no cross-entropy.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    if model is None:
        letters = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"\P{L}", "")).cast("long")
        return rows.select(F.col("id").alias(id_column), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("cross_entropy"), letters.alias("n_letters"), F.lit(False).alias("fits"))

    def predict(batches):
        for part in chunks(batches):
            entropy, letters = model.cross_entropy(part.column("text"))
            best = entropy.argmin(axis=1)
            least = entropy[np.arange(len(best)), best]
            score = 1 / np.exp((least[:, None] - entropy) * np.minimum(letters, SURE_AFTER)[:, None]).sum(axis=1)
            some = letters > 0
            names = np.where(some, np.array(model.languages, object)[best], "und")
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(names, pa.string()), pa.array(np.where(some, score, 0.0)), pa.array(least), pa.array(letters),
                 pa.array(some & (least <= model.limits[best]))],
                ["id", "lang_pred", "score", "cross_entropy", "n_letters", "fits"])

    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, cross_entropy double, n_letters long, fits boolean").withColumnRenamed("id", id_column)
