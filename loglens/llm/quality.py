"""Reject texts that a model of trusted text finds unlikely.

A word model is trained on texts that people have marked as good.  The
perplexities of other good texts set a limit for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ngrams import NgramModel, fit_ngrams, score_texts
from .saved import saved
from .words import beside

#: Share of the trusted texts that set the limits; the model learns from all others.
HELD_BACK = 0.2
#: A limit lies this many times as far above the median as this quantile does.
UPPER, REACH = 0.99, 2.0
#: Different held-back texts that show how far the texts of a language, or of all together, lie apart.
ENOUGH_TEXTS = 20
#: A text counts as if it had this many words more of middling likelihood, so that a few rare words don't condemn a short one.
TYPICAL_WORDS = 20


@dataclass
class QualityModel:
    """``limits`` holds per language the median and the limit of the log10 perplexity, as ``middle`` and ``limit`` are for all together."""

    words: NgramModel
    limits: DataFrame
    middle: float
    limit: float


def _surprise() -> Column:
    return -F.col("score") / F.col("n_tokens")


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", label_column: str = "quality") -> QualityModel:
    """Learn from the texts that ``labels`` marks 1; the other labels are not used.

    A hash of its id tells whether a trusted text trains the model or, as
    ``HELD_BACK`` of them do, sets the limits; equal ones of these count once.
    A language with fewer than ``ENOUGH_TEXTS`` of them has a median of its own,
    but the spread of all languages together.  With too few in all languages,
    nothing is rejected.  The trusted ids are broadcast, so no text is shuffled.
    """
    trusted = labels.where(F.col(label_column) == 1).select(F.col(id_column).alias("id")).where("id is not null").distinct()
    learned = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * (1 - HELD_BACK))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    words = fit_ngrams(texts.join(F.broadcast(trusted.where(learned)), "id", "left_semi"))
    held_back = texts.join(F.broadcast(trusted.where(~learned)), "id", "left_semi")
    judged = score_texts(held_back, words, "id", keep=("lang",)).withColumn("surprise", _surprise())
    middle, upper = (F.percentile_approx("surprise", q, 1000) for q in (0.5, UPPER))
    found = judged.select("lang", "surprise").distinct().rollup("lang").agg(
        F.count("*").alias("n"), middle.alias("middle"), (middle + REACH * (upper - middle)).alias("limit"), F.grouping_id().alias("together"))
    found = saved(found, "quality-limits")
    common = found.where((F.col("together") == 1) & (F.col("n") >= ENOUGH_TEXTS)).first()
    middle, limit = (common["middle"], common["limit"]) if common else (float("inf"), float("inf"))
    borrowed = F.greatest(F.lit(limit), F.col("middle") + (limit - middle if common else limit))
    own = F.when(F.col("n") >= ENOUGH_TEXTS, F.col("limit")).otherwise(borrowed)
    return QualityModel(words, found.where("together = 0 and lang is not null").select("lang", "middle", own.alias("limit")), middle, limit)


def _judged(scored: DataFrame, model: QualityModel, language: Column) -> DataFrame:
    """Add ``kept``; a language without trusted texts, or none, has the limit of all languages together."""
    limits = model.limits.select(F.col("lang").alias("language"), "middle", "limit")
    middle, limit = F.coalesce("middle", F.lit(model.middle)), F.coalesce("limit", F.lit(model.limit))
    smoothed = (-F.col("score") + TYPICAL_WORDS * middle) / (F.col("n_tokens") + TYPICAL_WORDS)
    return scored.join(limits, language == F.col("language"), "left").withColumn("kept", (smoothed <= limit) | (limit == float("inf")))


def classify_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Judge every whole text: columns id, language, ``n_tokens``, ``perplexity`` for each word and ``kept``.

    One row for each input row, repeated and null ids included.  A null or empty
    text has one token, its end, and is kept: the model has nothing against it.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    judged = _judged(score_texts(texts, model.words, "id", keep=("lang",)), model, F.col("lang"))
    return judged.select(F.col("id").alias(id_column), F.col("lang").alias(language_column), "n_tokens", F.pow(F.lit(10.0), _surprise()).alias("perplexity"), "kept")


def keep_good_texts(docs: DataFrame, model: QualityModel, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text the model accepts, with all their columns."""
    packed, restored = beside(docs, text_column)
    scored = score_texts(packed.withColumn("id", F.lit(0)), model.words, "id", keep=("row", "text"))
    return _judged(scored, model, restored[docs.columns.index(language_column)]).where("kept").select(restored)
