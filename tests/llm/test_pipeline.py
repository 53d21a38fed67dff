"""The corpus pipeline from documents to packed pieces, stage by stage.

All texts here are made up for the test.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loglens.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, n: int, syllables: str = "ka lo mi ne ru ta so vi") -> str:
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw, home = random.Random(21), tmp_path_factory.mktemp("corpus")
    texts = {i: prose(draw, 80) for i in range(120)}
    texts |= {200: texts[3], 201: texts[3] + " ka", 202: None, 203: "too short", 204: "same words again " * 60}
    texts |= {300 + i: prose(draw, 80, "zu pf gr") for i in range(3)}
    passage = prose(draw, 30)
    texts[400] = prose(draw, 40) + " " + passage.upper() + " " + prose(draw, 40)
    tables = {
        "documents": ([(i, t, "xx", "web", len(t or "")) for i, t in texts.items()], DOCUMENTS),
        "labels": ([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, passage)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{home}/{name}.parquet")
    return str(home), texts


def test_each_stage_takes_out_what_it_is_for(spark, folder):
    home, texts = folder
    docs, left = spark.read.parquet(f"{home}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, home)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    sound, good, single, clean = left
    assert not {202, 203, 204} & sound and len(sound & set(range(120))) >= 110
    assert sound - good >= {300, 301, 302} & sound and len(good & set(range(120))) >= len(sound & set(range(120))) - 3
    assert len({3, 200, 201} & single) == 1 and good - single <= {3, 200, 201}
    assert single - clean == {400} & single


def test_the_pipeline_returns_every_token_of_what_it_keeps(spark, folder):
    home, texts = folder
    library = Tokenizer.from_file(jobs.tokenizer_path())
    found = {}
    for piece in sorted(corpus_pipeline.run(spark, home).collect(), key=lambda p: (p.doc_id, p.start)):
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert len(found) >= 105 and not {202, 203, 204, 400} & set(found)
    for key, ids in found.items():
        assert ids == [*library.encode(texts[key], add_special_tokens=False).ids, 1]


def test_the_pipeline_accepts_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
