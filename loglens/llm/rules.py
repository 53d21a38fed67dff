"""Reject texts whose make-up is odd for their language and source.

A few fixed base rules reject texts that are too short or repeat themselves.
The other rules have no fixed cutoffs: quantile sketches of each measure are
kept per language and source, merged upwards where a source is small, and set
the range outside of which a text is rejected.  Everything is a DataFrame
expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .saved import saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated if the text holds it twice; an even number.
WINDOW = 8
#: Base rules: fewest words, and most words in repeated windows in per cent.
FEWEST_WORDS, MOST_REPEATED = 20, 30
#: A source has its own range from this many texts on; below, its language's is used, then that of all texts.
OWN_RANGE = 500
#: A range reaches this many times the distance between the inner quantiles beyond them, and the margin below besides.
LOW, HIGH, REACH = 0.2, 0.8, 4.0
#: Measures of a text that the ranges bound, and the least margin of each.
MEASURES = {"word_length": 0.5, "symbols_per_word": 0.05, "duplicate_lines": 0.5}


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words which the text holds at least twice."""

    def windows(hashes: Column) -> Column:
        """Hashes of all windows, each made from those of its two halves."""
        half = WINDOW // 2
        halves = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, half)]))
        whole = lambda found: F.transform(found, lambda h, i: F.xxhash64(h, F.get(found, i + half)))
        return F.slice(_let(halves, whole), F.lit(1), F.size(hashes) - WINDOW + 1)

    def repeated(found: Column) -> Column:
        places = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        same = lambda ranked, k, h: F.coalesce(F.get(ranked, k)["h"] == h, F.lit(False))
        twice = _let(F.sort_array(places), lambda ranked: F.filter(ranked, lambda x, k: same(ranked, k - 1, x["h"]) | same(ranked, k + 1, x["h"])))
        begins = F.sort_array(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda seen, i: F.struct((seen["n"] + i + WINDOW - F.greatest(i, seen["end"])).alias("n"), (i + WINDOW).alias("end"))
        return F.aggregate(begins, start, add, lambda seen: seen["n"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    counted = _let(hashes, lambda h: _let(windows(h), lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), repeated(found)).otherwise(0)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0).cast("long")


def with_measures(docs: DataFrame, text: Column) -> DataFrame:
    """Add the counts that the rules use; a null text has no words.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in repeated windows).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.withColumn("words", F.array_remove(F.split(text, SPACE), ""))
            .withColumn("lines", lines)
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
                "n_lines": F.size("lines").cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("words"))})
            .drop("words", "lines"))


def _measures() -> dict[str, Column]:
    per = lambda count, of: F.col(count) / F.greatest(F.col(of), F.lit(1))
    return {"word_length": per("word_chars", "n_words"), "symbols_per_word": per("n_symbols", "n_words"), "duplicate_lines": per("n_dup_lines", "n_lines")}


def learn_ranges(measured: DataFrame) -> DataFrame:
    """The range of each measure per language and source, from sketches over all texts with enough words.

    ``measured`` has columns ``lang`` and ``source`` (nulls are a group of their
    own) beside the counts of ``with_measures``.
    """
    names = list(MEASURES)
    sketches = (measured.where(F.col("n_words") >= FEWEST_WORDS).select("lang", "source", *[c.alias(n) for n, c in _measures().items()])
                .groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names]))
    sketches = saved(sketches, "sketches")

    def merged(*by: str) -> DataFrame:
        prefix = "lang_" if by else "all_"
        return sketches.groupBy(*by).agg(F.sum("n").alias(f"{prefix}n"), *[F.kll_merge_agg_double(n).alias(f"{prefix}{n}") for n in names])

    languages = merged("lang").withColumnRenamed("lang", "language")
    all_texts = merged()
    groups = sketches.join(languages, F.col("lang").eqNullSafe(F.col("language")), "left").join(F.broadcast(all_texts))  # one row
    own, language = F.col("n") >= OWN_RANGE, F.col("lang_n") >= OWN_RANGE
    ranges = {}
    for name, margin in MEASURES.items():
        sketch = F.when(own, F.col(name)).when(language, F.col(f"lang_{name}")).otherwise(F.col(f"all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (LOW, HIGH))
        ranges[f"{name}_from"] = low - REACH * (high - low) - margin
        ranges[f"{name}_to"] = high + REACH * (high - low) + margin
    return saved(groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[c.alias(n) for n, c in ranges.items()]), "ranges")


def judge(measured: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``: within its group's ranges and not failed by a base rule."""
    base = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    inside = reduce(lambda a, b: a & b, [F.coalesce(c.between(F.col(f"{n}_from"), F.col(f"{n}_to")), F.lit(True)) for n, c in _measures().items()])
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return (measured.withColumn("base_failed", base).join(ranges, same, "left")
            .withColumn("kept", ~F.col("base_failed") & inside).drop(*ranges.columns))


def apply_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Measure and judge every whole text, one row for each input row.

    Columns: the id, the counts of ``with_measures``, ``base_failed`` and
    ``kept``.  Null and empty texts have no words, so they fail; repeated and
    null ids are judged like others.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"), F.col(source_column).alias("source"))
    measured = saved(with_measures(texts, F.col("text")).drop("text"), "measures")
    return judge(measured, learn_ranges(measured)).withColumnRenamed("id", id_column).drop("lang", "source", "n_lines")


def keep_sound_texts(docs: DataFrame, text_column: str = "text", language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(docs.columns)])
    packed = docs.select(row.alias("row"), F.col(language_column).alias("lang"), F.col(source_column).alias("source"))
    measured = with_measures(packed, F.col(f"row.c{docs.columns.index(text_column)}"))
    kept = judge(measured, learn_ranges(measured.drop("row"))).where("kept")
    return kept.select(*[F.col(f"row.c{n}").alias(c) for n, c in enumerate(docs.columns)])
