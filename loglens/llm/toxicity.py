"""Score texts for toxicity by the insults in them, also when letters are put in between.

The kernel compares two words by the three-letter subsequences they share;
a subsequence counts less the further its letters are apart.  A support
vector machine over Nystroem features, the similarities to a set of landmark
words, tells insults from other words.  As every such similarity is a sum
over subsequences, so is the machine's verdict: workers look up one number
for each subsequence of a word.  A sentence is as toxic as its worst word, a
text as its worst sentence.

The machine learns from labelled sentences.  All sentences of a clean text
are clean; of a toxic text only the worst must be toxic, and which one that is
the machine of the round before says.  Words that mark toxic texts by their
number alone start it off.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saved import saved
from .words import Memory, Words, chunks, code_points, distinct

#: Labelled texts learned from at most; words compared with, and other words learned from, at most.
LABELLED_TEXTS, LANDMARKS, OTHER_WORDS = 20_000, 384, 20_000
#: A subsequence spans this many places at most and loses this factor with each place beyond three.
SPAN, DECAY = 6, 0.6
#: Longer words are judged in overlapping parts of this many letters.
PART = 16
#: Letters of the shortest word that is judged.
SHORTEST = 3
#: Texts that hold a word before it can be learned from.
FEWEST_TEXTS = 4
#: A word is an insult if chance alone would give it its share of toxic texts less often than one word in exp(SURE) times all.
SURE = 3.0
#: What errors on all insults, or on all other words, weigh against a wide margin.
COST, OTHERS_COUNT = 30_000, 8
#: Copies of each insult with a letter put in that are learned too, and times the machine is fitted to sentences.
VARIANTS, REFITS = 3, 4
#: The worst sentence of a toxic text is learned if it looks worse than this share of the clean texts; else the label may be wrong.
CLEAR = 0.95
SENTENCE_END = r"(?<=[.!?])[\x20\x09-\x0D]+|\n"
REMEMBERED = 1_000_000
CODES = 64  # 1 and 2 mark a word's start and end, 3-28 the letters a-z, 29 a digit, the rest share 30-63

_gaps = [(0, b, c) for b, c in combinations(range(1, SPAN), 2)]
_numbers, _memories = count(), {}


@dataclass
class ToxicityModel:
    """``weights`` of the subsequences, ``bias``, and ``slope`` and ``middle`` that turn a verdict into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    middle: float = 0.0
    key: str = field(default_factory=lambda: f"model-{next(_numbers)}")

    def word_verdicts(self, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How far each word is on the insults' side; words of fewer letters than SHORTEST are far on the other."""
        codes, starts, owner = parts(points, at)
        out = np.full(len(at) - 1, -10.0, np.float32)
        if len(codes):
            total, norm = np.zeros(len(starts)), np.zeros(len(starts))
            for key, place, weight in subsequences(codes, starts):
                total += np.bincount(place, self.weights[key] * weight, len(starts))
                norm += np.bincount(place, minlength=len(starts)) * weight**2
            np.maximum.at(out, owner, total / np.sqrt(np.maximum(norm, 1e-9)) + self.bias)
        return out

    def each_word(self, words: Words) -> np.ndarray:
        """The verdict on every word of a text column; those on words seen before are remembered."""
        memory, known = _memories.get(self.key) or (Memory(REMEMBERED), np.zeros(0, np.float32))
        codes, first = distinct(words.hashes())
        if memory.full(len(first)):
            memory.clear()
            known = known[:0]
        numbers, fresh = memory.find(words.hashes()[first])
        known = np.concatenate([known, self.word_verdicts(*code_points(words, first[fresh]))])
        _memories.clear()
        _memories[self.key] = memory, known
        return known[numbers[codes]]

    def verdicts(self, texts: pa.Array) -> np.ndarray:
        """The highest verdict on a word of each text."""
        words = Words(texts)
        out = np.full(len(texts), -10.0)
        np.maximum.at(out, np.repeat(np.arange(len(texts)), words.counts()), self.each_word(words))
        for text, spelled in spaced_words(words):
            points = np.frombuffer(spelled.lower().encode("utf-32-le"), np.uint32)
            out[text] = max(out[text], self.word_verdicts(points, np.array([0, len(points)]))[0])
        return out


def spaced_words(words: Words) -> list[tuple[int, str]]:
    """Words written with a space after each letter, with the number of their text."""
    single = np.concatenate([[False], words.ends - words.starts == 1, [False]])
    change = np.flatnonzero(single[1:] != single[:-1])
    begins, ends = change[::2], change[1::2]
    found = []
    for a, b in zip(begins[ends - begins > 3], ends[ends - begins > 3]):
        text = int(np.searchsorted(words.first, a, "right")) - 1
        found.append((text, words.data[words.starts[a:b]].tobytes().decode("ascii", "replace")))
    return found


def parts(points: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the letters and digits of words between end marks, where each part starts, and its word."""
    kinds, which = np.unique(points, return_inverse=True)
    coded = np.zeros(len(kinds), np.int32)
    for n, c in enumerate(kinds.tolist()):
        coded[n] = c - 94 if 97 <= c <= 122 else 29 if chr(c).isdigit() else 30 + c % 34 if chr(c).isalpha() else 0
    codes = coded[which] if len(kinds) else np.zeros(0, np.int32)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))[codes > 0]
    codes = codes[codes > 0]
    sizes = np.bincount(owner, minlength=len(at) - 1)
    starts = np.cumsum(sizes) - sizes
    pieces = np.where(sizes > PART, -(-(sizes - PART) // (PART // 2)) + 1, (sizes >= SHORTEST).astype(np.int64))
    word = np.repeat(np.arange(len(sizes)), pieces)
    begin = (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * (PART // 2)
    length = np.minimum(sizes[word] - begin, PART) + 2
    ends = np.cumsum(length)
    out = np.ones(int(ends[-1]) if len(ends) else 0, np.int32)
    inner = np.repeat(starts[word] + begin - 1 - ends + length, length) + np.arange(len(out))
    marks = np.zeros(len(out), bool)
    marks[ends - length] = marks[ends - 1] = True
    out[~marks] = codes[inner[~marks]]
    out[ends - 1] = 2
    return out, ends - length, word


def subsequences(codes: np.ndarray, starts: np.ndarray):
    """For each way to space three letters: the hashed triples, their part's number and their weight."""
    part = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
    for a, b, c in _gaps:
        inside = np.flatnonzero(part[: len(codes) - c] == part[c:]) if len(codes) > c else np.zeros(0, np.int64)
        yield (codes[inside] * CODES + codes[inside + b]) * CODES + codes[inside + c], part[inside], DECAY ** (c - 2)


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences of whole words as (word, key, weight), each word's weights of unit length."""
    joined = [w[:PART] for w in words]
    points = np.frombuffer("".join(joined).encode("utf-32-le"), np.uint32)
    codes, starts, owner = parts(points, np.cumsum([0, *map(len, joined)]))
    found = [(owner[place], key, np.full(len(key), weight)) for key, place, weight in subsequences(codes, starts)]
    word, key, weight = (np.concatenate(x) for x in zip(*found))
    return word, key, weight / np.sqrt(np.bincount(word, weight**2, len(words)))[word]


def fit_words(insults: list[str], others: list[str], texts: list[int]) -> ToxicityModel:
    """Fit the machine to two lists of words, the landmarks first.

    Copies of the insults with a letter put in are learned as well.  An insult counts by the ``texts`` that it marks.
    """
    landmarks = insults[: LANDMARKS * 3 // 4] + others[: LANDMARKS // 4]
    draw = np.random.default_rng(7)
    altered = []
    for word in insults * VARIANTS:
        at = int(draw.integers(1, len(word)))
        altered.append(word[:at] + chr(int(draw.integers(97, 123))) + word[at:])
    insults, texts = insults + altered, texts * (VARIANTS + 1)
    of, key, weight = _features(landmarks)
    keys, row = np.unique(key, return_inverse=True)
    table = np.zeros((len(keys) + 1, len(landmarks)), np.float32)  # the last row stands for all other subsequences
    np.add.at(table, (row, of), weight)
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    good = values > 1e-6 * values.max()
    to_features = vectors[:, good] / np.sqrt(values[good])

    def similarities(words: list[str]) -> np.ndarray:
        word, key, weight = _features(words)
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        known = np.flatnonzero(keys[at] == key)
        out = np.zeros((len(words), len(landmarks)))
        order = known[np.argsort(word[known], kind="stable")]
        begins = np.flatnonzero(np.diff(word[order], prepend=-1))
        for i in range(0, len(begins), 500):
            a, b = begins[i], begins[i + 500] if i + 500 < len(begins) else len(order)
            out[word[order[begins[i : i + 500]]]] = np.add.reduceat(table[at[order[a:b]]] * weight[order[a:b], None], begins[i : i + 500] - a)
        return out

    x = np.vstack([similarities(insults), similarities(others)]) @ to_features
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.concatenate([np.ones(len(insults)), -np.ones(len(others))])
    share = np.concatenate([np.array(texts) / sum(texts), np.full(len(others), OTHERS_COUNT / len(others))])
    cost = COST * share
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps for the squared hinge loss
        wrong = y * (x @ w) < 1
        xs, c = x[wrong], cost[wrong, None]
        new = np.linalg.solve(np.eye(len(w)) + xs.T @ (c * xs), xs.T @ (c[:, 0] * y[wrong]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    weights = np.zeros(CODES**3, np.float32)
    weights[keys] = table[:-1] @ (to_features @ w[:-1])
    return ToxicityModel(weights, float(w[-1]))


def worst_words(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """The worst word of each sentence of labelled texts: columns id, toxic, ``verdict`` and ``word``.

    Of a word longer than PART, the part that looks worst is returned.
    """
    sentences = texts.select("id", "toxic", F.explode(F.split("text", SENTENCE_END)).alias("text"))

    def judge(batches):
        for part in chunks(batches):
            words = Words(part.column("text"))
            verdicts, filled = model.each_word(words), np.flatnonzero(words.counts())
            order = np.lexsort((verdicts, np.repeat(np.arange(part.num_rows), words.counts())))
            worst = order[words.first[1:][filled] - 1]
            rows = part.take(pa.array(filled)).select(["id", "toxic"])
            found = pa.array([worst_part("".join(filter(str.isalnum, words.text(i).lower())), model) for i in worst], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(verdicts[worst].astype(np.float64)), found], ["id", "toxic", "verdict", "word"])

    kind = texts.schema["id"].dataType.simpleString()
    return sentences.mapInArrow(judge, f"id {kind}, toxic boolean, verdict double, word string").where(F.length("word") >= SHORTEST)


def worst_part(word: str, model: ToxicityModel) -> str:
    """The word itself, or of a longer one the PART letters that look worst."""
    if len(word) <= PART:
        return word
    cut = [word[i : i + PART] for i in range(0, len(word) - PART // 2, PART // 2)]
    points = np.frombuffer("".join(cut).encode("utf-32-le"), np.uint32)
    return cut[int(model.word_verdicts(points, np.cumsum([0, *map(len, cut)])).argmax())]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from the sentences of labelled texts.

    At most about ``LABELLED_TEXTS`` labels are used, chosen by a hash of their
    id; labels that are null or have no text teach nothing.  If no word tells
    toxic texts from others, every text scores 0.
    """
    known = labels.select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("toxic")).where("id is not null and toxic is not null").dropDuplicates(["id"])
    share = int(1_000_000 * min(1.0, LABELLED_TEXTS / max(known.count(), 1)))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    texts = saved(texts, "labelled-texts")
    words = F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\x20\x09-\x0D]", ""), r"[\x20\x09-\x0D]+"))
    seen = (texts.select("toxic", F.explode(words).alias("word")).groupBy("word")
            .agg(F.sum(F.col("toxic").cast("int")).alias("toxic"), F.count("*").alias("texts"))
            .where((F.col("texts") >= FEWEST_TEXTS) & F.length("word").between(SHORTEST, PART)))
    seen = saved(seen, "labelled-words")
    toxic, all_texts, tested = texts.agg(F.sum(F.col("toxic").cast("int")), F.count("*")).crossJoin(seen.agg(F.count("*"))).first()
    if not toxic or toxic == all_texts or not tested:
        return ToxicityModel(np.zeros(CODES**3, np.float32), -10.0)
    base, own = F.lit(toxic / all_texts), F.col("toxic") / (F.col("texts") + 0.01)
    evidence = F.col("toxic") * F.log(own / base) + (F.col("texts") - F.col("toxic")) * F.log((1 - own) / (1 - base))
    marked = (own > base + 0.5 * (1 - base)) & (evidence > float(np.log(tested)) + SURE)
    insults = seen.where(marked).orderBy(F.desc("toxic"), "word").limit(OTHER_WORDS).toPandas()
    others = seen.where(own <= base).orderBy(F.desc("texts"), "word").limit(OTHER_WORDS // 4).toPandas()["word"].tolist()
    if not len(insults) or not others:
        return ToxicityModel(np.zeros(CODES**3, np.float32), -10.0)
    insults = dict(zip(insults["word"], insults["toxic"].tolist()))
    model = fit_words(list(insults), others, list(insults.values()))
    for _ in range(REFITS):
        sentences = saved(worst_words(texts, model), "judged-sentences")
        worst = sentences.groupBy("id", "toxic").agg(F.max(F.struct("verdict", "word")).alias("worst")).select("toxic", "worst.*").toPandas()
        clear = worst["verdict"] > worst["verdict"][~worst["toxic"]].quantile(CLEAR)
        insults = worst["word"][worst["toxic"] & clear].value_counts().sort_index().sort_values(ascending=False, kind="stable").to_dict() or insults
        alike = (sentences.groupBy("word").agg(F.max("verdict").alias("verdict"), F.count_if("toxic").alias("toxic"), F.count("*").alias("all"))
                 .where(F.col("toxic") * 2 < F.col("all")).orderBy(F.desc("verdict"), "word").limit(OTHER_WORDS // 4).toPandas()["word"])
        others = [w for w in dict.fromkeys([*others, *alike]) if w not in insults]
        model = fit_words(list(insults), others, list(insults.values()))
    judged = score_toxicity(texts.select("id", "text"), model, "id").select("id", "verdict").join(chosen, "id").toPandas()
    model.slope, model.middle = calibrate(judged["verdict"].to_numpy(), judged["toxic"].to_numpy())
    return model


def calibrate(verdicts: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The verdict that parts toxic texts from others with the fewest errors, and a slope for the scores around it."""
    order = np.argsort(-verdicts, kind="stable")
    hits = np.concatenate([[0], np.cumsum(np.where(toxic[order], 1, -1))])
    ranked = np.concatenate([[verdicts.max() + 1], verdicts[order], [verdicts.min() - 1]])
    hits[1:-1][ranked[1:-2] == ranked[2:-1]] = -len(hits)  # texts with equal verdicts stay together
    best = int(hits.argmax())
    return 4.0, float((ranked[best] + ranked[best + 1]) / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: columns id, ``score`` from 0 to 1 and the ``verdict`` on its worst word.

    One row for each input row, repeated and null ids included.  Null and empty
    texts and texts without a letter score close to 0.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def score(batches):
        for part in chunks(batches):
            verdicts = model.verdicts(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(1 / (1 + np.exp(model.slope * (model.middle - verdicts)))), pa.array(verdicts)], ["id", "score", "verdict"])

    return rows.mapInArrow(score, f"id {kind}, score double, verdict double").withColumnRenamed("id", id_column)
