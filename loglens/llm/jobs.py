"""Corpus jobs: each applies one operation to whole tables in a folder.

A job takes the session and the folder that holds ``<table>.parquet``.  Models
are learned from texts that a hash of the document's id picks, and the others
are marked ``held_out``, so each result carries its own test.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

from .decontamination import find_passages
from .language import learn_languages, predict_languages
from .mixing import mix_sources, taken_words
from .near_duplicates import near_duplicates
from .ngrams import fit_ngrams, score_texts
from .packing import pack_documents
from .quality import classify_quality, learn_quality
from .rules import apply_rules
from .saved import saved
from .tokens import count_tokens
from .toxicity import learn_toxicity, score_toxicity
from .urls import Rule, filter_urls
from .vector_codes import encode_vectors, learn_codebooks, with_group_error
from .whitening import learn_whitening, whiten

#: Tokens of a training sequence.
SEQUENCE = 2048
#: Addresses that are always allowed or blocked.
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def tokenizer_path() -> str:
    """The word tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = _fold(5) == 0
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of all documents under a model of trusted text, and whether it is within the language's limit."""
    docs = read_table(spark, folder, "documents")
    return classify_quality(docs, learn_quality(docs, read_table(spark, folder, "labels")))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; a quarter of them is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(4) == 2
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "fits")


def text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and judge them by the ranges of their language and source."""
    return apply_rules(read_table(spark, folder, "documents"))


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the addresses of all pages."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences, with a checksum of each piece's token ids in their place."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path(), SEQUENCE)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles are at least 80 per cent alike."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4, percent=80)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens of all documents and mark those longer than a sequence."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of all documents under a word model; a seventh of them is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(7) == 2
    model = fit_ngrams(docs.where(~held_out | F.col("doc_id").isNull()))
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every place in the documents that holds a passage of the benchmark."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the weights of their sources; how many words the mix takes of each."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken_words().alias("taken"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings; a row for each vector and component."""
    vectors = read_table(spark, folder, "embeddings")
    model = learn_whitening(vectors)
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    n, explained, error = (model.n, model.explained, model.identity_error) if model else (0, [], 0.0)
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to codes, with their errors by vector and by label."""
    vectors = read_table(spark, folder, "embeddings")
    books = learn_codebooks(vectors)
    encoded = saved(encode_vectors(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    digest = books.sha256() if books else ""
    return with_group_error(encoded, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
