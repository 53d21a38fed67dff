"""Corpus operations against plain Python versions and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loglens.llm import decontamination, jobs, language, near_duplicates, ngrams, packing, quality, rules, tokens, toxicity, urls
from loglens.llm.words import Words, beside

WORD = re.compile("[^\x20\x09-\x0D]+")
#: A clashing name beside the usual columns, nulls, an empty text, white space alone, repeated rows and a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Ärger über   Öl.\n\nÄrger über Öl."), (4, "Ärger über   Öl.\n\nÄrger über Öl."),
       (None, "a text without an id"), (6, "ab " * 40_000), (7, "x" * 200_000), (8, "<|endoftext|> it's 3,5.a")]
SCHEMA = "doc_id long, text string, lang string, source string, score string, row int"


def prose(draw: random.Random, n: int, syllables: str = "ka lo mi ne ru ta so vi") -> str:
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(n)) + "."


def lower(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "de" if i == 4 else None, None, "kept", 0) for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_the_pattern():
    texts = ["a b", "", " x\ty ", "é b c", "A" * 100_000 + " B"]
    words = Words(pa.array([*texts, None]))
    assert [words.text(i) for i in range(len(words))] == [w for t in texts for w in WORD.findall(t)]
    same = Words(pa.array([t.lower() for t in texts[:1] + texts[4:]])).hashes()
    assert (Words(pa.array(texts[:1] + texts[4:])).hashes() == same).all()


def test_rows_survive_clashing_names(odd):
    packed, restored = beside(odd, "text")
    assert sorted(map(str, packed.select(restored).collect())) == sorted(map(str, odd.collect()))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(odd, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    else:
        import sentencepiece
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(library.encode(t))
    found = sorted((r.n_bytes, r.n_tokens) for r in tokens.count_tokens(odd, path).collect())
    assert found == sorted((len((t or "").encode()), count(t or "")) for _, t in ODD)


def test_packing_is_a_round_trip(odd, nothing):
    path = jobs.tokenizer_path()
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd.where("doc_id <> 4"), path, 64).collect()
    for key, text in ODD:
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        if key in (None, 4):
            continue
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    padding = sum(64 - n for n in sequences.values() if n & (n - 1))
    assert max(sequences.values()) <= 64 and padding < 0.05 * sum(sequences.values())
    assert packing.pack_documents(nothing, path).count() == 0


def test_cuts_cost_least():
    draw = random.Random(3)
    for _ in range(50):
        places = np.cumsum([0, *(draw.randint(1, 6) for _ in range(9))])
        penalties = np.array([0, *(draw.choice([0, 2, 5]) for _ in range(8)), 0])
        options = []
        for n in range(9):
            for inner in combinations(range(1, 9), n):
                chosen = [0, *inner, 9]
                sizes = np.diff(places[chosen])
                if sizes.max() <= 10:
                    options.append((10 - sizes).sum() + penalties[chosen].sum())
        cuts = packing.plan_cuts(places, penalties, 10)
        assert (10 - np.diff(cuts)).sum() + penalties[np.searchsorted(places, cuts)].sum() == min(options)


def test_measures_match_plain_python(odd):
    draw = random.Random(5)
    line = prose(draw, 12)
    texts = [*(t for _, t in ODD), f"{line}\n# $ {line}\n{line}", prose(draw, 30), "one two " * 9]
    frame = odd.sparkSession.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in rules.with_measures(frame, frame["text"]).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rules_reject_odd_texts_and_keep_ordinary_ones(spark, odd, nothing):
    draw = random.Random(8)
    rows = [(i, prose(draw, 60), "xx", f"s{i % 2}", "", 0) for i in range(300)]
    rows += [(1000 + i, prose(draw, 60).replace(" ", "*** "), "xx", "s0", "", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in rules.apply_rules(docs).where("kept").collect()}
    assert len(kept & set(range(300))) >= 297 and not kept & set(range(1000, 1020))
    assert {r.doc_id for r in rules.keep_sound_texts(docs).collect()} == kept
    assert rules.apply_rules(odd).count() == len(ODD) and rules.apply_rules(nothing).count() == 0
    assert rules.keep_sound_texts(odd).columns == odd.columns


def test_urls_follow_the_longest_rule_and_else_their_template(spark):
    cases = {1: ("HTTP://A.COM/x?y", "a.com", "/x", "allow", "com/"), 2: ("http://b.example.com/en/1", "b.example.com", "/en/1", "block", "example.com/en/"),
             3: ("http://www.example.com/en/1", "www.example.com", "/en/1", "allow", "www.example.com/en/"), 4: ("http://xcom/", "xcom", "/", None, None),
             5: (None, "", "", None, None), 6: ("no scheme/en", "", "", None, None), 7: ("http://q.net#/es/", "q.net", "", None, None)}
    rows = [(i, c[0]) for i, c in cases.items()]
    rows += [(100 + i, f"http://h{i % 3}.net/fr/{i}") for i in range(60)] + [(200 + i, f"http://o{i % 3}.org/fr/{i}") for i in range(9)]
    rows += [(300 + i, f"http://h{i % 3}.com/ok/{i}") for i in range(60)] + [(400 + i, f"http://o{i % 3}.org/ok/{i}") for i in range(9)]
    found = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), jobs.URL_RULES).collect()}
    assert len(found) == len(rows)
    for key, (_, host, path, verdict, rule) in cases.items():
        assert (found[key].host, found[key].path, found[key].rule) == (host, path, rule)
        assert verdict is None or found[key].verdict == verdict
    assert {found[200 + i].verdict for i in range(9)} == {"block"} and {found[400 + i].verdict for i in range(9)} == {"allow"}


def test_urls_of_a_branch_without_rules_follow_other_hosts(spark):
    urls_of = [f"http://a.net/{s}/{i}" for s in ("es", "fr", "de") for i in range(40)] + [f"http://b.com/de/{i}" for i in range(40)]
    found = urls.filter_urls(spark.createDataFrame(list(enumerate(urls_of)), "page_id long, url string"), jobs.URL_RULES).collect()
    assert {r.verdict for r in found if r.path.startswith("/de/")} == {"allow"} and len(found) == len(urls_of)


def test_urls_keep_the_many_sections_of_a_host_apart(spark):
    rules_of = [urls.Rule("block", "a.org", "/s1/x"), urls.Rule("allow", "a.org", "/s2/x")]
    urls_of = [f"http://a.org/s{s}/{kind}{i}" for s in range(40) for kind in "xy" for i in range(12)] + [f"http://a.org/user/{i}/posts/{i}" for i in range(30)]
    found = urls.filter_urls(spark.createDataFrame(list(enumerate(urls_of)), "page_id long, url string"), rules_of).collect()
    assert {r.template for r in found} == {*(f"s{s}/*" for s in range(40)), "user/*/posts/*"}
    assert {r.verdict for r in found if r.path.startswith("/s1/")} == {"block"} and {r.verdict for r in found if r.path.startswith("/s2/")} == {"allow"}


def test_near_duplicates_match_all_pairs(spark, odd, nothing):
    draw = random.Random(11)
    texts = {}
    for family in range(12):
        base = prose(draw, 80).split()
        for _ in range(draw.randint(1, 9)):
            words = base[:]
            for _ in range(draw.randint(0, 5)):
                words[draw.randrange(len(words))] = "new" + str(draw.randrange(10**6))
            texts[len(texts) + 1] = " ".join(words)
    texts |= {500: texts[1], 501: texts[1].upper(), 502: "two words", 503: "Two  words", 504: "", 505: None}
    sets = {}
    for key, text in texts.items():
        w = lower(text)
        sets[key] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {key: key for key in texts}
    for a, b in sorted(combinations(sorted(texts), 2)):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, shingle=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), g, g == k) for k, g in group.items()}
    assert near_duplicates.near_duplicates(odd).count() == len(ODD) and near_duplicates.near_duplicates(nothing).count() == 0
    left = near_duplicates.drop_near_duplicates(odd)
    assert left.columns == odd.columns and left.count() == len(ODD) - 1


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 103), (103, 101)]
    found = {r.id: r.component for r in near_duplicates.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 101: 100, 103: 100}


def test_word_model_counts_exactly_and_sums_to_one(spark, odd):
    draw = random.Random(2)
    texts = [prose(draw, 40, "ka lo mi") for _ in range(60)]
    model = ngrams.fit_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = Counter(w for t in texts for w in [*lower(t), None])
    assert (model.n_tokens, model.n_words) == (sum(counts.values()), len(counts))
    sample = [texts[0], "KA unseen lo", "", None]
    n, known, base, score = model.score(pa.array(sample))
    for i, text in enumerate(sample):
        words = [*lower(text), None]
        assert (n[i], known[i]) == (len(words), sum(w in counts for w in words))
        assert base[i] == pytest.approx(sum(math.log10((counts[w] + 1) / (model.n_tokens + len(counts) + 1)) for w in words))
    after = [w for w in counts if w] + ["unseen"]
    whole = model.score(pa.array(["ka " + w for w in after]))[3]  # P(ka) P(w | ka) P(end | w)
    single = model.score(pa.array(after))[3]  # P(w) P(end | w)
    assert score[0] > base[0] and np.isfinite(whole).all() and np.isfinite(single).all()
    every = 10 ** model.pair_log_probs("ka", [*after[:-1], None])
    assert every.sum() + 10 ** model.pair_log_probs("ka", ["unseen"])[0] == pytest.approx(1, abs=1e-6)
    assert ngrams.score_texts(odd, model, keep=("row", "source")).count() == len(ODD)


def test_large_counts_stay_exact():
    keys, counts = ngrams.tally([np.array([7, 7, 8], np.uint64)], np.array([3_000_000_000, 3_000_000_000, 1], np.uint64))
    assert keys.tolist() == [7, 8] and counts.tolist() == [6_000_000_000, 1]


def test_count_tables_hold_every_count(spark, tmp_path):
    draw = np.random.default_rng(6)
    counted = {(int(c), int(w)): int(n) for c, w, n in zip(
        draw.choice([5, 9, 2**63, 2**63 + 2**31, *range(2**40, 2**40 + 300)], 4000), draw.integers(0, 400, 4000), draw.choice([1, 2, 3, 254, 255, 256, 2**34], 4000))}
    context, word = (np.array(x, k) for x, k in zip(zip(*sorted(counted)), (np.uint64, np.uint32)))
    ngrams._save(f"file://{tmp_path}/level2-0", ngrams._few_and_many(context, word, np.array([counted[k] for k in sorted(counted)], np.uint64)))
    asked = [*counted, (5, 1000), (6, 1), (2**41, 1), (2**40 + 2**31 + 1, 1), (2**64 - 1, 1)]
    found = ngrams._Level(f"file://{tmp_path}", 2, 1).get(np.array([c for c, _ in asked], np.uint64), np.array([w for _, w in asked], np.uint32))
    for (c, w), column in zip(asked, found.T.tolist()):
        after = [n for (other, _), n in counted.items() if other == c]
        assert column == [counted.get((c, w), 0), sum(after), after.count(1), after.count(2), sum(n > 2 for n in after)]


def test_word_model_looks_two_words_back(spark):
    texts = ["ka so lo"] * 30 + ["mi so ne"] * 20 + ["ta ka so lo vi"] * 3 + [None, "so"]
    model = ngrams.fit_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    likely, unlikely = model.score(pa.array(["ka so lo", "ka so ne"]))[3]
    assert likely > unlikely + 1
    triples = Counter(t for text in texts for w in [["<", "<", *lower(text), ">"]] for t in zip(w, w[1:], w[2:]))
    pairs = Counter()
    for (_, b, c), n in triples.items():
        pairs[b, c] += n if b == "<" else 1
    singles = Counter(c for _, c in pairs)

    def chance(word, *before):
        counted = (singles, pairs, triples)[len(before)]
        cut = ngrams.discounts([sum(n == k for n in counted.values()) for k in (1, 2, 3, 4)])
        after = {(k[-1] if before else k): n for k, n in counted.items() if not before or k[:-1] == before}
        lower_chance = chance(word, *before[1:]) if before else 1 / (len(singles) + 1)
        if not after:
            return lower_chance
        own = after.get(word, 0)
        return (own - cut[min(own, 3)] + sum(cut[min(n, 3)] for n in after.values()) * lower_chance) / sum(after.values())

    for text in ("ka so lo", "ka so ne", "vi unseen so lo", ""):
        words = ["<", "<", *lower(text), ">"]
        assert model.score(pa.array([text]))[3][0] == pytest.approx(sum(math.log10(chance(c, a, b)) for a, b, c in zip(words, words[1:], words[2:])))


def test_quality_keeps_text_like_the_trusted(spark, odd):
    draw = random.Random(4)
    rows = [(i, prose(draw, 60), "xx", None, "", 0) for i in range(200)] + [(900 + i, prose(draw, 60, "zu pf gr"), "xx", None, "", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(150)] + [(900, 0), (None, 1), (3, None)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    kept = {r.doc_id for r in quality.classify_quality(docs, model).where("kept").collect()}
    assert kept == set(range(200))
    assert {r.doc_id for r in quality.keep_good_texts(docs, model).collect()} == kept
    assert quality.classify_quality(odd, model).count() == len(ODD) and quality.keep_good_texts(odd, model).columns == odd.columns
    untrusted = quality.learn_quality(docs, labels.where("quality = 0"))
    assert quality.classify_quality(docs, untrusted).where("kept").count() == len(rows)


def test_quality_learns_from_every_trusted_text_that_sets_no_limit(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('w', id) as text", "'xx' as lang")
    model = quality.learn_quality(docs, docs.selectExpr("doc_id", "1 as quality"))
    learned = docs.where("pmod(xxhash64(doc_id), 1000000) < 800000").count()
    assert (model.words.n_words, model.words.n_tokens) == (learned + 1, 2 * learned)


def test_quality_of_a_language_with_one_trusted_text(spark):
    draw = random.Random(12)
    held_back = [r.id for r in spark.range(5000, 5100).where("pmod(xxhash64(id), 1000000) >= 800000").limit(2).collect()]
    rows = [(i, prose(draw, 60), "xx", None, "", 0) for i in range(300)]
    for lang, first, sound, trusted in (("yy", 1000, "ka lo mi ne ru ta so vi", held_back[0]), ("zz", 2000, "zu pf gr on", held_back[1])):
        rows += [(i, prose(draw, 60, sound), lang, None, "", 0) for i in [*range(first, first + 40), trusted]]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in [*range(300), *held_back]], "doc_id long, quality int")
    found = quality.classify_quality(docs, quality.learn_quality(docs, labels))
    assert found.where("kept").count() == len(rows)


def test_languages_of_unseen_texts(spark, odd):
    draw = random.Random(6)
    sound = {"aa": "ka lo mi ne", "bb": "zu pf gr on", "cc": "éa çi lo ñu"}
    rows = [(n * 100 + i, prose(draw, 25, s), lang) for n, (lang, s) in enumerate(sound.items()) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id % 100 < 30"))
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    odd_found = language.predict_languages(odd, model).collect()
    assert len(odd_found) == len(ODD) and {r.lang_pred for r in odd_found if r.doc_id in (1, 2, 3)} == {"und"}
    assert all(0 <= r.score <= 1 for r in odd_found)


def test_insults_are_found_with_letters_put_in(spark, odd):
    draw = random.Random(9)
    insults = ["blockhead", "numbskull", "twerp"]
    rows, labels = [], []
    for i in range(400):
        words = prose(draw, 40).split()
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(insults)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([r for r in labels if r[0] % 5] + [(None, 1), (7, None)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(t) for i, t in labels if i % 5 == 0) >= 79
    cases = ["you b.l.o.c.k.h.e.a.d", "numbxskull!", "t w e r p", "kalomi neruta", ""]
    assert (model.verdicts(pa.array(cases)) > model.middle).tolist() == [True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())


def test_insults_are_learned_from_sentences(spark):
    """Half of the made-up insults here stand in one text each, so only their sentences can teach them."""
    draw = random.Random(10)
    endings = [a + b for a in "bdfghjklmnpqrstvwz" for b in "aeiou"]
    rows, labels = [], []
    for i in range(600):
        sentences = [prose(draw, 8) for _ in range(5)]
        if i % 4 == 0:
            sentences[i % 5] = f"{prose(draw, 3)[:-1]} {'grumbold' if i % 8 else 'zwackelfritz' + draw.choice(endings)} {prose(draw, 3)}"
            if i % 16 == 0:
                sentences[i % 5] += " zwackelfritz."
        rows.append((i, " ".join(sentences)))
        labels.append((i, int(i % 4 == 0)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels.where("doc_id % 5 > 0"))
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum(found[i] == (i % 4 == 0) for i in range(600)) >= 594
    texts = docs.join(labels, "doc_id").selectExpr("doc_id as id", "toxic = 1 as toxic", "text").where("id in (0, 1)")
    worst = toxicity.worst_words(texts, model).collect()
    assert len(worst) == 11 and max(worst, key=lambda r: r.verdict).word.startswith("zwackelfritz")


def test_passages_are_found_with_edits(spark, odd, nothing):
    draw = random.Random(1)
    passage = prose(draw, 30)
    letters = list(passage)
    for at in draw.sample(range(len(letters)), len(letters) // 20):
        letters[at] = "q"
    del letters[len(letters) // 2]
    rows = [(1, f"{prose(draw, 50)} {passage} {prose(draw, 50)}"), (2, prose(draw, 20) + "".join(letters).upper()), (3, prose(draw, 200)),
            (4, passage[: len(passage) // 2]), (5, passage.replace(" ", "\n ")), (6, None), (7, ""), (8, f"{passage} {passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, passage), (10, passage), (11, None), (12, ""), (13, "short")], "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 5, 8, 8]
    exact = next(r for r in found if r.doc_id == 1)
    assert exact.edits == 0 and rows[0][1][exact.start : exact.end] == passage.rstrip(".")
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 4, 6, 7}
    assert decontamination.drop_contaminated(odd, items).count() == len(ODD) and decontamination.find_passages(nothing, items).count() == 0
    assert decontamination.find_passages(docs, items.where("text is null")).count() == 0


def test_jobs_cover_every_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = lambda folds, fold: {i for i in docs if zlib.crc32(str(i).encode()) % folds == fold}
    for job, folds, fold in ((jobs.toxic_texts, 5, 0), (jobs.text_languages, 4, 2), (jobs.text_scores, 7, 2)):
        found = job(spark, folder).collect()
        assert {r.doc_id for r in found} == set(docs) and {r.doc_id for r in found if r.held_out} == held(folds, fold)
    for job in (jobs.text_quality, jobs.text_rules, jobs.duplicate_texts, jobs.token_counts):
        assert sorted(r.doc_id for r in job(spark, folder).collect()) == sorted(docs)
    assert {r.doc_id for r in jobs.packed_sequences(spark, folder).collect()} == set(docs)
    assert jobs.page_urls(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert jobs.benchmark_passages(spark, folder).count() > 0


@pytest.mark.parametrize("texts", [[], [(1, None, "de"), (2, "...", "de"), (3, "Wort", None)]])
def test_languages_without_anything_to_learn(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    assert model is None
    assert [(r.lang_pred, r.score, r.fits) for r in language.predict_languages(docs, model).collect()] == [("und", 0.0, False)] * len(texts)


def test_corpus_models_accept_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.classify_quality(nothing, quality.learn_quality(nothing, labels)).collect() == []
    assert toxicity.score_toxicity(nothing, toxicity.learn_toxicity(nothing, labels)).collect() == []
    assert ngrams.score_texts(nothing, ngrams.fit_ngrams(nothing)).collect() == []
    assert tokens.count_tokens(nothing, jobs.tokenizer_path()).collect() == []
    assert urls.filter_urls(spark.createDataFrame([], "page_id long, url string"), jobs.URL_RULES).collect() == []


def edits_within(passage: str, text: str) -> int:
    """The least number of edits that turn the passage into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def test_passages_of_any_length_are_found_with_spread_edits(spark):
    draw = random.Random(12)
    letter = lambda: draw.choice("abcdefghijklmnopqrstuvwxyz")
    items, docs = [], []
    for size in [*range(8, 36), 50, 79]:
        passage = "".join(letter() for _ in range(size))
        items.append((size, passage))
        for copy in range(6):
            edited, edits = list(passage), size // 10 + (copy == 5)
            for k in range(edits):
                at = (k + 1) * size // (edits + 1)
                edited[at] = draw.choice(["", "7", edited[at] + "7"])
            docs.append((size * 10 + copy, "".join(letter() for _ in range(30)) + "".join(edited) + "".join(letter() for _ in range(30))))
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert found == {(d, i) for d, text in docs for i, passage in items if i == d // 10 and edits_within(passage, text) <= i // 10}


def test_sequences_end_inside_a_sentence_only_if_it_fits_none():
    sentences = np.array([5, 60, 61, 90, 300, 310])
    places, penalties = packing.cut_places(400, np.array([61, 400]), sentences, 64)
    inner = places[penalties == packing.INNER_PENALTY]
    assert inner.min() > 90 and inner.max() < 400 and not ((inner >= 300) & (inner <= 310)).any()
