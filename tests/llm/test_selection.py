"""Fingerprints, the filter audit and target resampling against plain Python."""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from test_corpus import ODD, by_id, edited, empty, prose, table

from caisse.llm import (filter_audit, importance_sampling, language_model, quality_rules, resampling,
                        simhash, slices, toxicity)

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def slow_fingerprint(text):
    words = WORD.findall((text or "").encode().lower())
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def slow_components(prints, ids, max_bits=4):
    parent = list(range(len(prints)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits:
            parent[root(a)] = root(b)
    least = {}
    for at, i in enumerate(ids):
        least[root(at)] = min(i, least.get(root(at), i))
    return [least[root(at)] for at in range(len(prints))]


# -- fingerprints --------------------------------------------------------------

def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(slices.slices, "__defaults__", (64,))
    texts = [prose(seed, 120) for seed in range(10)]
    texts += [edited(t, every, at) for at, t in enumerate(texts) for every in (100, 60, 9)]
    texts += [texts[0], texts[0].upper(), *ODD]
    random.Random(3).shuffle(texts)
    ids = list(range(7, 7 + len(texts)))
    prints = [slow_fingerprint(t) for t in texts]
    assert [simhash.fingerprint(t and t.encode()) % (1 << 64) for t in texts] == prints
    want = dict(zip(ids, zip([f"{p:016x}" for p in prints], slow_components(prints, ids),
                             strict=True), strict=True))
    got = simhash.simhash_components(table(spark, texts, ids))
    assert by_id(got, "fingerprint", "component_id") == want


@pytest.mark.parametrize(("max_bits", "crowd"), [(4, 1 << 14), (4, 20), (3, 30), (0, 1)])
def test_crowded_buckets_are_cut_again_without_losing_links(spark, max_bits, crowd):
    rnd = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(6):
        centre = rnd.getrandbits(64)
        for _ in range(40):
            prints.add(centre ^ sum(1 << k for k in rnd.sample(range(64), rnd.randrange(7))))
    prints = sorted(prints)
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints],
                               "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64))
             for r in simhash.fingerprint_links(df, max_bits, crowd).collect()]
    at = {p: k for k, p in enumerate(prints)}
    root = np.arange(len(prints))
    simhash.unite(root, np.array([at[a] for a, _ in links], int),
                  np.array([at[b] for _, b in links], int))
    want = slow_components(prints, range(len(prints)), max_bits)
    assert root.tolist() == want


def test_fingerprints_of_repeated_and_missing_ids(spark):
    docs = table(spark, ["a b c d e", "a b c d e", "a b c d e", None, ""], [5, 5, None, None, 9])
    rows = simhash.simhash_components(docs).collect()
    same = f"{slow_fingerprint('a b c d e'):016x}"
    assert collections.Counter((r.doc_id, r.fingerprint, r.component_id) for r in rows) == {
        (5, same, 5): 2, (None, same, 5): 1, (None, "0" * 16, 9): 1, (9, "0" * 16, 9): 1}
    assert simhash.simhash_components(empty(spark)).count() == 0


# -- filters in every order ------------------------------------------------------

def slow_audit(rows, quality, toxic):
    """``rows``: (id, part, text)."""
    first = {}
    for i, _, text in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    fails, parts = {}, collections.defaultdict(list)
    for i, part, text in rows:
        text = text or ""
        words = WORD.findall(text.encode())
        fails[i] = {f for f, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}.items() if failed}
        parts[part or ""].append(i)
    out, total = {}, collections.Counter()
    for part, ids in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                failing = {i for i in ids if f in fails[i]}
                gone = failing & left
                left -= gone
                total[part, f] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(failing - gone), sum(fails[i] == {f} for i in ids),
                    len(gone & quality), len(gone & toxic), (part, f))
    return {k: (*v[:-1], total[v[-1]]) for k, v in out.items()}


def test_audit_matches_all_orders_run_one_by_one(spark):
    rnd = random.Random(2)
    texts = list(ODD)
    for seed in range(60):
        text = prose(seed, rnd.choice([50, 99, 100, 200]), rnd.choice([60, 4000]))
        text = text.upper() if rnd.random() < 0.3 else text
        texts += [text + rnd.choice(["", "", " #", " |"])] * rnd.choice([1, 1, 3])
    rows = [(k * 3, rnd.choice(["en", "de", None, ""]), t) for k, t in enumerate(texts)]
    rnd.shuffle(rows)
    quality = {i for i, _, _ in rows if rnd.random() < 0.5}
    toxic = {i for i, _, _ in rows if rnd.random() < 0.2}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "doc_id long, lang string, text string, quality int, id string")
    labels = spark.createDataFrame([(i, int(i in quality), int(i in toxic)) for i in
                                    quality | toxic] + [(1, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in
           filter_audit.audit_filters(docs, labels).collect()}
    assert got == slow_audit(rows, quality, toxic)


def test_audit_of_repeated_rows_missing_ids_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    schema = "doc_id long, lang string, text string"
    docs = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", "a")], schema)
    rows = filter_audit.audit_filters(docs, labels).where("filter_order = 'ABCDE'").collect()
    assert {(r.step, r.kept, r.removed, r.shapley) for r in rows} == {
        (1, 0, 1, 120), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0), (5, 0, 0, 0)}
    assert filter_audit.audit_filters(spark.createDataFrame([], schema), labels).count() == 0


# -- resampling towards a target -------------------------------------------------

def slow_features(text, size):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return words, [b" ".join(words[i:i + n]) for n in range(1, size + 1)
                   for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("size", [1, 3])
def test_resampling_matches_plain_python(spark, monkeypatch, size):
    monkeypatch.setattr(slices.slices, "__defaults__", (64,))
    texts = [prose(seed, 10 + seed % 40, 300) for seed in range(150)]
    texts += [*ODD, "Don't-STOP é中文x 3,5 " * 12, texts[30], texts[30]]
    wanted = [prose(seed, 30, 90) for seed in range(5)] + [None, ""]
    buckets = 500
    counts = [collections.Counter(zlib.crc32(f) % buckets for t in ts
                                  for f in slow_features(t, size)[1]) for ts in (texts, wanted)]
    (s, t), (all_s, all_t) = counts, [sum(c.values()) for c in counts]
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets)
                                       / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    want, enough = {}, []
    for i, text in enumerate(texts):
        words, features = slow_features(text, size)
        weight = sum(gain[zlib.crc32(f) % buckets] for f in features) // max(1, len(features))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = (len(features), weight, score)
        if len(words) >= 20:
            enough.append((-score, i))
    drawn = {i: rank for rank, (_, i) in
             enumerate(sorted(enough)[:10 * len(enough) // 100], 1)}
    got = resampling.resample_by_words(table(spark, texts), table(spark, wanted), max_words=size,
                                       buckets=buckets)
    assert by_id(got, "n_features", "weight", "score", "rank") == {
        i: (*row, drawn.get(i)) for i, row in want.items()}


def test_resampling_of_repeated_rows_missing_ids_and_no_rows(spark):
    docs = table(spark, [prose(1, 30)] * 3, [4, 4, None])
    rows = resampling.resample_by_words(docs, empty(spark), percent=100).collect()
    assert sorted((str(r.doc_id), str(r["rank"])) for r in rows) == [
        ("4", "1"), ("4", "2"), ("None", "None")]
    assert resampling.resample_by_words(empty(spark), docs).count() == 0


# -- all operators on the same odd table --------------------------------------------

def test_operators_ignore_columns_that_have_the_names_they_use(spark):
    """``label``, ``target``, ``id`` and others are ordinary columns of the documents."""
    texts = [prose(seed, 60, 300) for seed in range(40)] + [None, "", "one"]
    plain = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ["label", "target", "id", "quality", "toxic", "fingerprint", "score", "rank", "bucket"]
    clashing = plain.selectExpr("*", *[f"'x' AS {name}" for name in names])
    labels = spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(40)],
                                   "doc_id long, quality int, toxic int")
    runs = {
        "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        "resample": lambda docs: importance_sampling.resample(docs, labels),
        "simhash": simhash.simhash_components,
        "words": lambda docs: resampling.resample_by_words(docs, docs),
        "rules": lambda docs: quality_rules.judge(docs, quality_rules.fit_rules(docs, labels)).select(
            "doc_id", "n_words", "kept"),
    }
    for name, run in runs.items():
        assert sorted(map(str, run(clashing).collect())) == sorted(map(str, run(plain).collect())), name


def test_counts_beyond_32_bits_survive():
    counts = np.array([0, 5, (1 << 32) + 5, 7 << 40])
    assert language_model._from_planes(language_model._planes(counts)).tolist() == counts.tolist()
    assert language_model._from_planes(language_model._planes(counts[:2])).tolist() == [0, 5]
    assert language_model._from_planes(language_model._planes(counts[:0])).tolist() == []
