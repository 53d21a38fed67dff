"""Whitening, vector codes and source mixing against plain versions.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from loglens.llm import mixing
from loglens.llm.vector_codes import encode_vectors, learn_codebooks, nearest, with_group_error
from loglens.llm.whitening import cross_products, learn_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, row string, code string, whitened int"
BAD = [None, [0.5, None] + [0.0] * 9, [math.nan] * 11, [math.inf] + [0.0] * 10]


@pytest.fixture(scope="module")
def rows():
    """Vectors of 11 entries with copies, ties, a repeated and a missing id, one far-out entry, and rows that don't count."""
    draw = np.random.default_rng(1)
    vectors = np.round(draw.normal(size=(60, 11)) * draw.uniform(0.1, 1, 11), 2).astype(np.float32).tolist()
    vectors += vectors[:5] * 4 + [[900.0] + [0.0] * 10] + [[0.25] * 11] * 30
    ids = [None, 3, *range(3, len(vectors) + 1)]
    good = [(i, v, [None, 1, 2][n % 3]) for n, (i, v) in enumerate(zip(ids, vectors, strict=True))]
    return [(*r, "x", "old", 7) for r in good + [(1000 + n, v, 1) for n, v in enumerate(BAD)]]


def counted(rows):
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


def test_cross_products_are_exact():
    draw = np.random.default_rng(2)
    for high in (2, 1000, 2**40):
        x = draw.integers(-high, high, (130, 5))
        x[:, 2] = 7
        assert (cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_equals_a_plain_one(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = learn_whitening(frame)
    found = whiten(frame, model)
    assert found.columns == ["vec_id", "embedding", "label", "row", "code", "whitened", "deviation"]
    found = found.collect()
    kept = counted(rows)
    x = np.floor(np.array([r[1] for r in kept], float) * 1024).astype(int) + 100_000
    covariance = np.cov(x.T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    plain = (x - x.mean(axis=0)) @ (axes / np.sqrt(variances))[:, ::-1][:, :8]
    assert model.n == len(kept) == len(found) and model.identity_error < 1e-9
    assert np.allclose(model.explained, variances[::-1][:8] / np.trace(covariance))
    by_vector = {tuple(r[1]): abs(p) for r, p in zip(kept, plain, strict=True)}
    deviations = {tuple(r[1]): sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0), strict=True))
                  for r, row in zip(kept, x, strict=True)}
    for r in found:
        assert np.allclose(np.abs(r.whitened), by_vector[tuple(r.embedding)], atol=1e-7)
        assert r.deviation == deviations[tuple(r.embedding)]
    whitened = np.array([r.whitened for r in found])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(8), atol=1e-8)


def test_axes_without_variance_are_no_components(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0, 3.0]), (2, [0.5, 2.0, 3.0]), (3, [0.5, 2.0])], "vec_id int, embedding array<double>")
    found = whiten(frame, learn_whitening(frame)).collect()
    assert [len(r.whitened) for r in found] == [2, 2, 2]
    same = frame.where("vec_id = 1")
    assert [r.whitened for r in whiten(same, learn_whitening(same)).collect()] == [[]]


def plain_codes(vectors, labels, start, width=2, parts=8):
    whole = [[math.floor(4096 * x) for x in v] + [0] * (width * parts - len(v)) for v in vectors]
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for v in whole]
    books = [[cut[i][p] for i in start] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for v in cut:
                groups[near(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(groups[i]) for c in zip(*groups[i], strict=True)) if i in groups else e for i, e in enumerate(book)]
    out = [[near(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in o) for o in out]
    by_label = defaultdict(int)
    for label, error in zip(labels, errors, strict=True):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return [("".join(f"{i:02x}" for _, i in o), e, by_label[label]) for o, e, label in zip(out, errors, labels, strict=True)], digest


def test_codes_equal_a_plain_version(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = learn_codebooks(frame)
    found = with_group_error(encode_vectors(frame, model), "label").collect()
    kept = counted(rows)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:16]
    plain, digest = plain_codes([r[1] for r in kept], [r[2] for r in kept], order)
    assert model.sha256() == digest
    assert sorted((str(r.vec_id), r.code, r.error, r.label_error) for r in found) == sorted(
        (str(r[0]), *p) for r, p in zip(kept, plain, strict=True))


def test_tree_walk_keeps_no_order_but_that_of_its_rows():
    draw = np.random.default_rng(3)
    parts = draw.integers(-3, 3, (40_000, 6))
    parts = parts[np.lexsort(parts[:, ::-1].T)]
    entries = draw.integers(-3, 3, (5, 6))
    gaps = ((parts[:, None] - entries) ** 2).sum(axis=2)
    found, distance = nearest(parts, entries)
    assert (found == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_no_vectors_give_no_rows(spark):
    for some in ([], [(i, v, 1, "x", "c", 0) for i, v in enumerate(BAD)]):
        frame = spark.createDataFrame(some, SCHEMA)
        assert whiten(frame, learn_whitening(frame)).collect() == []
        assert with_group_error(encode_vectors(frame, learn_codebooks(frame)), "label").collect() == []


def plain_apportionment(shares, seats, limits):
    held = [0] * len(shares)
    for _ in range(seats):
        free = [i for i in range(len(shares)) if held[i] < limits[i] and shares[i] > 0]
        if not free:
            break
        held[max(free, key=lambda i: (shares[i] / (2 * held[i] + 1), -i))] += 1
    return held


def test_apportionment_gives_seats_to_the_highest_quotients():
    draw = random.Random(4)
    for _ in range(300):
        shares = [draw.choice([0, 1, 2, 5, draw.uniform(0, 50)]) for _ in range(draw.randint(1, 8))]
        seats = draw.randint(0, 60)
        limits = [draw.choice([1, 5, 100]) for _ in shares]
        found = mixing.apportion(np.array(shares, float), seats, np.array(limits))
        assert found.tolist() == plain_apportionment(shares, seats, limits), (shares, seats, limits)


def test_targets_share_out_the_excess():
    assert mixing.targets([100, 100, 100]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.targets([10, 100, 100]) == pytest.approx([30, 120, 60])
    assert mixing.targets([0, 0]) == [0, 0] and mixing.targets([]) == []
    found = mixing.targets([1, 2, 3000, 5, 0, 900])
    assert found[:2] == [3, 6] and sum(found) == pytest.approx(3908)


def test_a_mix_meets_its_targets(spark):
    draw = random.Random(5)
    word = lambda: draw.choice(["ä", "word", "x" * 30])
    docs = [(i % 900, "\t".join(word() for _ in range(draw.choice([0, 1, 30, 200]))), draw.choice(["a", "a", "a", "b", "", None]), 1)
            for i in range(1000)]
    docs += [(5000, None, "a", 1), (5001, " ".join(f"w{i}" for i in range(70_000)), "long", 1), (None, "one", "single", 1), docs[0], docs[0]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, mix int")
    found = mixing.mix_sources(frame, block=8).select("*", mixing.taken_words().alias("taken"))
    rows = found.collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.source) for r in rows))) == sorted(map(str, (d[:3] for d in docs)))
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.mix.size == len((r.text or "").split()) and r.taken <= 3 * r.mix.size
        assert all(0 <= s.start and s.length > 0 and s.start + s.length <= r.mix.size for s in r.mix.spans)
        taken[r.source] += r.taken
        target[r.source] = r.mix.target
    assert all(abs(taken[s] - target[s]) <= max(8, target[s] / 100) for s in target), (taken, target)
    again = mixing.mix_sources(frame.repartition(7), block=8).collect()
    assert sorted(str((r.doc_id, r.mix)) for r in again) == sorted(str((r.doc_id, r.mix)) for r in rows)
    pieces = mixing.mixed_texts(found).select("text", "times").collect()
    assert sum(len(p.text.split()) * p.times for p in pieces) == sum(taken.values())


def test_a_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(empty).collect() == []
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [(r.mix.size, r.mix.target, r.mix.spans) for r in mixing.mix_sources(blank).collect()] == [(0, 0.0, [])] * 2
