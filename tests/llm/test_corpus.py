"""Corpus operators against plain Python on small tables with odd rows."""

import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caisse.llm import (chat_format, decontamination, importance_sampling, language_model,
                        line_dedup, near_duplicates, quality_rules, sentencepiece_codec,
                        token_counts, toxicity)
from caisse.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, bands string, n_tokens string, id string"


def prose(seed, words, vocabulary=4000):
    """Made-up words in a fixed random order."""
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(words))


def edited(text, every, start=3):
    words = text.split()
    for at in range(start, len(words), every):
        words[at] = f"new{at}"
    return " ".join(words)


ODD = [None, "", " \n\t ", "one", "one", "é ☃ 中文 x", "a\n\n\nb\n", "x" * 5000,
       "Tab\tand\rreturn\x0b\x0c", "<|endoftext|> don't STOP they're", "  two   spaces "]


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "b", "n", "x") for i, t in zip(ids, texts, strict=True)],
                                 SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


# -- near-duplicates ---------------------------------------------------------

def test_near_duplicates_match_all_pairs(spark):
    originals = [prose(seed, 150) for seed in range(12)]
    texts = list(originals)
    for at, text in enumerate(originals[:8]):
        texts += [text, edited(text, 90), edited(text, 60, at), edited(text, 12)]
    texts += [edited(originals[0], 80, k) for k in range(40)]
    random.Random(1).shuffle(texts)
    texts += ODD
    got = by_id(near_duplicates.near_duplicate_classes(table(spark, texts)), "class_id")

    parts = [WORD.findall(t or "") for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in parts]
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert {k: v[0] for k, v in got.items()} == {i: root(i) for i in range(len(texts))}


def test_near_duplicates_of_texts_that_repeat_themselves(spark):
    once = [prose(seed, 200) for seed in range(12)]
    docs = table(spark, once + [" ".join([text] * 4) for text in once])
    got = by_id(near_duplicates.near_duplicate_classes(docs), "class_id")
    assert got == {i: (i % 12,) for i in range(24)}


def test_near_duplicates_that_no_hub_links(spark):
    # Without hubs, all that met in a bucket is still compared.
    docs = table(spark, [prose(5, 200), edited(prose(5, 200), 90), prose(6, 200)])
    got = by_id(near_duplicates.near_duplicate_classes(docs, rounds=0), "class_id")
    assert got == {0: (0,), 1: (0,), 2: (2,)}


def test_only_texts_that_can_be_similar_are_compared_across_classes(spark):
    def across(sets):
        rows = spark.createDataFrame(list(enumerate(map(sorted, sets))), "id long, shingles array<int>")
        pairs = near_duplicates._across(rows, rows.select("id", F.col("id").alias("class")), 0.8)
        return {(p.hub, p.id) for p in pairs.collect()}

    rnd = random.Random(4)
    sets = [set(rnd.sample(range(base, base + 44), rnd.randint(32, 44)))
            for base in (0, 0, 20, 100) for _ in range(20)]
    similar = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
               if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert similar and similar <= across(sets)
    # Many edits of one text, each too far from all others.
    original = list(range(100))
    assert across([set(rnd.sample(original, 87)) | set(range(1000 * n, 1000 * n + 13))
                   for n in range(1, 41)]) == set()


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", "other words here", None],
                 [5, 5, None, None])
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert collections.Counter((r.doc_id, r.class_id) for r in rows) == {(5, 5): 2, (None, None): 2}
    assert near_duplicates.near_duplicate_classes(empty(spark)).count() == 0


# -- benchmark items ---------------------------------------------------------

def test_leaks_with_new_values_need_consistent_slots(spark):
    asked = ("If Maria has 12 apples and buys 5 kg more apples from Peter, "
             "how many apples does Maria have now in total?")
    benchmark = spark.createDataFrame([(1, asked), (2, None), (3, ""), (4, prose(3, 30))],
                                      "item_id long, text string")
    told = asked.replace("Maria", "Anna").replace("12", "99").replace("5 kg", "7 g")
    mixed = "If Anna has 99 apples and buys 7 g more apples from Paul, how many apples does Otto"
    docs = table(spark, [f"Some words. {told} The end.", mixed + " have now in total?",
                         f"{prose(8, 50)} {asked}", prose(9, 50), *ODD,
                         f"x {' '.join(prose(3, 30).split()[:8])} {prose(5, 40)}"])
    got = by_id(decontamination.find_leaks(docs, benchmark), "item_id", "new_values")
    assert got == {0: (1, True), 2: (1, False)}
    left = decontamination.remove_leaks(docs, benchmark)
    assert left.count() == docs.count() - 2 and left.columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(empty(spark), benchmark).count() == 0


def test_leaks_with_one_changed_value_or_other_case(spark):
    asked = ("On Monday the baker Maria sold 12 loaves to the school near the old town hall, then "
             "she went home and slept well, and on the next day Peter came to her shop early in "
             "the morning with his two small children and asked politely for another 12")
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    docs = table(spark, [asked.replace("another 12", "another 30"), asked.lower(), asked.upper(),
                         asked.replace("12 loaves", "7 loaves").replace("another 12", "another 3"),
                         prose(1, 50)])
    got = by_id(decontamination.find_leaks(docs, benchmark), "item_id", "new_values")
    assert {i: item for i, (item, _) in got.items()} == {0: 1, 1: 1, 2: 1, 3: 1}
    assert not got[1][1] and not got[2][1] and got[3][1]


def test_sums_are_found_by_their_exact_words(spark):
    """Made-up sums inside other text, against a search for windows of five words."""
    rnd = random.Random(4)

    def sum_of(terms):
        return "".join(f"{rnd.randrange(2, 40)} {rnd.choice('+-*')} " for _ in range(terms))

    asked = [f"What is {sum_of(2 + k % 4)}{k}?" for k in range(40)] + ["Solve 3 x + 4 = 19", "7 + 5"]
    told = [text if k % 2 else re.sub(r"\d+", lambda n: str(int(n[0]) + 1), text)
            for k, text in enumerate(asked)]
    texts = [f"{prose(k, 30)} ({text.lower()}) {prose(k + 99, 9)}" for k, text in enumerate(told)]
    texts += ["7 + 5", "What is it + 3 * x?", *ODD]

    def windows(text):
        words = [w.strip("?().,=") or w for w in WORD.findall((text or "").lower())]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} - {()}

    held = [windows(text) for text in texts]
    want = {(k, item) for k, there in enumerate(held) for item, text in enumerate(asked)
            if len(windows(text) & there) >= 0.8 * len(windows(text))}
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    got = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert len(want) == 21 and not any(r.new_values for r in got)


# -- tokens ------------------------------------------------------------------

def test_token_counts_equal_the_library(spark, small_dir):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = ODD + ["IT'S 5kg12 ''s ΑΣ İx ﬁ ½ ß", "ab" * 60 + " ", "a\xa0b\x85c", prose(1, 3000)]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet")
              .select("text").limit(60).collect()]
    rows = by_id(token_counts.count_tokens(table(spark, texts), path, budget=100,
                                           with_prefixes=True),
                 "n_tokens", "n_bytes", "over_limit", "fitting_bytes", "prefix_tokens")

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    for at, text in enumerate(t or "" for t in texts):
        tokens, size, over, fitting, prefix = rows[at]
        assert (tokens, size, over) == (count(text), len(text.encode()), count(text) > 100)
        words = list(WORD.finditer(text))
        assert len(prefix) == len(words)
        for number in (0, len(words) // 2, len(words) - 1):
            if words:
                assert prefix[number] == count(text[:words[number].end()])
        if over:
            cut = text.encode()[:fitting].decode()
            assert count(cut) <= 100 < count(text[:next(
                w.end() for w in words if w.end() > len(cut))])
    assert token_counts.count_tokens(empty(spark), path).count() == 0


def test_sentencepiece_ids_equal_the_library_and_decode(spark, small_dir):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + [" " * 50 + "a" + " " * 3, "abc" * 100, "\x00</s> <s>", "a  b   c"]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet")
              .select("text").limit(60).collect()]
    codec = sentencepiece_codec.load_codec(path)
    encoded = sentencepiece_codec.encode(table(spark, texts), codec)
    rows = by_id(sentencepiece_codec.decode(encoded, codec), "ids", "decoded")
    for at, text in enumerate(texts):
        ids, decoded = rows[at]
        assert decoded == text
        assert ids == (None if text is None else library.encode(text))
    assert sentencepiece_codec.encode(empty(spark), codec).count() == 0


# -- quality -----------------------------------------------------------------

def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    seen = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {at + k for at in range(len(words) - 2) for k in range(3)
                if seen[tuple(words[at:at + 3])] > 1}
    lines = text.split("\n")
    again = sum(line in lines[:at] and bool(WORD.search(line)) for at, line in enumerate(lines))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again,
            len(repeated), len(lines))


def test_text_statistics(spark):
    texts = ODD + ["a b c a b c a", "a a a a a", "x y\nx y\n x y\n\n\nx y", "#* a|b <c> é%"]
    got = by_id(quality_rules.text_statistics(table(spark, texts)), *quality_rules.STATISTICS)
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_learned_rules_part_junk_from_prose(spark):
    good = [prose(s, 60 + s) for s in range(150)]
    junk = [" ".join(f"{w}&&&" for w in prose(s, 80).split()) for s in range(500, 550)]
    docs = table(spark, good + junk + ODD)
    known = labels(spark, [(i, int(i < 150), None) for i in range(0, 200, 2)] + [(None, 1, 1)])
    rules = quality_rules.fit_rules(docs, known)
    kept = by_id(quality_rules.judge(docs, rules), "kept")
    assert all(kept[i][0] for i in range(150)) and not any(kept[i][0] for i in range(150, 200))
    left = quality_rules.keep_good(docs, rules)
    assert left.columns == docs.columns and left.count() == 150
    assert quality_rules.fit_rules(docs, known.limit(0)) == []


def test_target_like_documents_are_drawn(spark):
    docs = table(spark, [prose(s, 80) for s in range(150)] + [
        " ".join(f"{w} |" for w in prose(s, 80).split()) for s in range(500, 550)] + ODD[:3])
    known = labels(spark, [(i, int(i < 150), None) for i in range(0, 200, 2)])
    drawn = [r.doc_id for r in importance_sampling.resample(docs, known, share=0.7).collect()]
    assert len(drawn) == round(0.7 * 203) and sum(i >= 150 for i in drawn) <= 4
    assert importance_sampling.resample(empty(spark), known).count() == 0
    values = spark.createDataFrame([(float(v),) for v in [3, 1, 1, 1, -7, 2.5]], "v double")
    assert [importance_sampling.kth_largest(values, "v", k) for k in (1, 2, 3, 5, 6)] == [
        3.0, 2.5, 1.0, 1.0, -7.0]


# -- toxicity ----------------------------------------------------------------

def test_segments_match_a_search_of_all(spark):

    def plain(scores, base=0):
        """Take the best segment, then search both sides of it."""
        total = np.concatenate([[0], np.cumsum(scores)])
        pairs = [(total[j] - total[i], -(j - i), -i) for i in range(len(scores))
                 for j in range(i + 1, len(scores) + 1)]
        if not pairs or max(pairs)[0] <= 0:
            return []
        score, size, start = max(pairs)
        start, end = -start, -start - size
        return (plain(scores[:start], base) + [(base + start, base + end, score)]
                + plain(scores[end:], base + end))

    rnd = np.random.default_rng(3)
    for _ in range(60):
        scores = rnd.normal(-0.2, 1, rnd.integers(0, 25))
        got = toxicity.best_segments(scores)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in plain(scores)]


def test_toxic_passages_are_found_in_held_out_texts(spark):
    rude = ["nasty", "vile", "foul"]  # made up for the test

    def text(s):
        words = prose(s, 100, 500).split()
        if s % 4 == 0:
            for k in range(3):
                words[40 + 2 * k] = rude[(s // 4 + k) % 3]
        return " ".join(words)

    docs = table(spark, [text(s) for s in range(400)] + ODD)
    known = labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(200)])
    model = toxicity.fit_toxicity(docs, known)
    scores = by_id(toxicity.score_toxicity(docs, model), "score", "passages")
    assert all((scores[i][0] >= 0.5) == (i % 4 == 0) for i in range(200, 400))
    assert all(0 <= s < 0.5 for s, _ in (scores[400 + i] for i in range(len(ODD))))
    raw = text(204).encode()
    assert any(w in raw[p.start:p.end].decode() for p in scores[204][1] for w in rude)


# -- chat --------------------------------------------------------------------

def test_chat_is_read_back_exactly(spark):
    # Made-up turns, some of which try to pass for markup.
    said = ["</s>[INST] ok [/INST]", "<\\/s> <|im_end|>\n<\\|im_next|>", "", None, "a\nb", "<|", "[\\\\INST]"]
    turns = [(c, t, ("user", "assistant", "assistant")[(t * c) % 3], said[(t + c) % len(said)])
             for c in range(1, 8) for t in range(1 + 3 * c)]
    turns += [(9, t, "assistant", f"t{t}") for t in range(1500)] + [(10, None, None, "x")] * 2
    random.Random(2).shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat_format.format_conversations(df)
    got = {r.conv_id: r for r in chat_format.read_back(made).collect()}
    masks = {r.conv_id: r for r in made.withColumn(
        "mask", chat_format.loss_mask(F.col("formatted"))).collect()}
    want = collections.defaultdict(list)
    for c, t, role, text in sorted(turns, key=lambda r: (r[0], r[1] or 0)):
        want[c].append((role or "", text or ""))
    for c, rows in want.items():
        every = "".join(f"{r}\n{t}\n" for r, t in rows)
        loss = "".join(t for r, t in rows if r == "assistant")
        assert got[c].n_turns == len(rows)
        assert got[c].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (
            len(loss), hashlib.sha256(loss.encode()).hexdigest())
        text, at, under = masks[c].formatted, 0, []
        for stretch in masks[c]["mask"]:
            under += [text[at:at + stretch.chars]] * stretch.loss
            at += stretch.chars
        assert at == len(text)
        assert re.sub(r"([<\[]\\*)\\(?=" + chat_format.CONTROL_TAILS + ")", r"\1",
                      "\0".join(under)).replace("\0", "") == loss
    assert chat_format.format_conversations(df.limit(0)).count() == 0


# -- language model ----------------------------------------------------------

def test_language_model_counts_and_beats_single_tokens(spark):
    import math
    # Two made-up languages, whose words end in different letters.
    texts = ["The " + prose(s, 200, 300).replace(" ", f"{'ae'[s // 3 % 2]} ") for s in range(60)] + ODD
    scored = language_model.score_texts(table(spark, texts), F.col("doc_id") % 3 != 0)
    got = by_id(scored, "n_tokens", "n_known", "train_tokens", "base_score", "score")
    upper = {c: c + 32 for c in range(65, 91)}
    tokens = [WORD.findall((t or "").translate(upper)) + ["\n"] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for at, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert got[at][:3] == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[at][3] == pytest.approx(base)
    held = [i for i in range(60) if i % 3 == 0]
    assert sum(got[i][4] for i in held) > sum(got[i][3] for i in held)
    assert language_model.score_texts(empty(spark), F.lit(True)).count() == 0


def test_word_probabilities_of_a_context_add_up_to_one():
    rnd = np.random.default_rng(5)
    words, befores, earliers = 50, 2, 2
    # Every word after every pair of words; the words are split over two buckets.
    seen = rnd.poisson(3, (words, befores, earliers))
    seen[:, 0, 0] += 1
    size = befores * earliers + befores + words

    def bucket(some):
        word, before, earlier = (x.ravel() for x in np.meshgrid(
            some, np.arange(befores), np.arange(earliers), indexing="ij"))
        pair = np.arange(len(some) * befores)
        return language_model.Bucket(
            seen[some].ravel(), np.repeat(pair, earliers), before * earliers + earlier,
            befores * earliers + pair % befores, size - words + np.repeat(some, befores))

    parts = [bucket(np.arange(10)), bucket(np.arange(10, words))]
    seatings = [language_model.first_seating(b) for b in parts]
    customers, tables = (sum(x) for x in zip(*(
        language_model.own_sums(b, s, size) for b, s in zip(parts, seatings, strict=True)),
        strict=True))
    tables[-words:] = np.minimum(customers[-words:], 1)
    model = language_model.Model(words, int(seen.sum()), (0.5, 0.5, 0.5))
    root = language_model.Root(int(customers[-words:].sum()), int(tables[-words:].sum()))
    chance = sum(language_model.predict(b, s, customers, tables, model, root)[0]
                 .reshape(-1, befores * earliers).sum(0)
                 for b, s in zip(parts, seatings, strict=True))
    # The slot of unknown words has what is missing, the same in every context but for its share.
    assert ((chance > 0.9) & (chance < 1)).all()


def test_language_model_reads_blocks_in_little_memory(monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 << 20)
    monkeypatch.setattr(language_model, "TaskContext", SimpleNamespace(
        get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rnd = np.random.default_rng(1)
    texts = [" ".join(map(str, rnd.zipf(1.3, 500) % 100_000)) for _ in range(1500)]
    batch = pa.RecordBatch.from_pydict(
        {"id": range(1500), "text": texts, "learn": [True] * 1500})
    run = language_model.read_blocks(SimpleNamespace(mapInArrow=lambda run, _: run), 4, {})
    assert sum(1 for _ in run(iter([batch]))) == 3 * 17
    tracemalloc.start()
    try:
        collections.deque(run(iter([batch])), maxlen=0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # A token takes three bytes of these texts; eleven whole numbers for each may be held.
    assert peak < 32 * language_model.BLOCK_BYTES


def test_language_model_keeps_no_table_but_its_scores(spark):
    tables = Path(checkpoint_root(spark)) / "tables"
    before = set(tables.rglob("*.parquet"))
    docs = table(spark, [prose(s, 40, 30) for s in range(20)] + [None])
    assert language_model.score_texts(docs, F.col("doc_id") % 3 != 0).count() == 21
    left = set(tables.rglob("*.parquet")) - before
    assert {path.parent.name.rstrip("0123456789") for path in left} == {"scores"}


def test_core_of_a_bucket_adds_up_to_the_whole():
    rnd = np.random.default_rng(1)
    pair = np.sort(np.append(np.arange(60), rnd.integers(0, 60, 140)))
    # The first 30 places are shared, the others belong to this bucket.
    bucket = language_model.Bucket(rnd.poisson(0.8, 200), pair, rnd.integers(10, 80, 200),
                                   rnd.integers(80, 90, 60), rnd.integers(0, 10, 60))
    core = language_model.core_of(bucket, 90, 30)
    assert len(core.bucket.customers) < 100
    triples = rnd.integers(1, core.bucket.customers + 1)
    pairs = rnd.integers(1, language_model._by_pair(core.bucket, triples) + 1)
    seating = language_model.Seating(triples, pairs)
    whole = language_model.own_sums(bucket, language_model.whole_seating(bucket, seating), 90)
    own = language_model.own_sums(core.bucket, seating, len(core.customers))
    for every, changing, rest in zip(whole, own, core[1:], strict=True):
        assert (changing + rest)[:30].tolist() == every[:30].tolist()
        assert (changing + rest)[core.bucket.context].tolist() == every[
            bucket.context[bucket.customers > 1]].tolist()


def test_whole_words_before_decide_the_next(spark):
    # Made-up words with the same ending; the two before a word tell which it is.
    rnd = random.Random(3)
    names = [f"w{i}ing" for i in range(12)]
    after = {pair: rnd.choice(names) for pair in itertools.product(names, names)}

    def text():
        words = rnd.choices(names, k=2)
        for at in range(60):
            words.append(rnd.choice(names) if at % 6 == 0 else after[words[-2], words[-1]])
        return " ".join(words)

    docs = table(spark, [text() for _ in range(200)])
    got = by_id(language_model.score_texts(docs, F.col("doc_id") % 4 != 0), "perplexity")
    held = [got[i][0] for i in range(0, 200, 4)]
    assert sum(held) / len(held) < 3


def test_text_scores_hardly_depend_on_the_number_of_buckets(spark):
    texts = [" ".join(["the"] * 3 + [w] * 2)[:400] if s % 9 == 0 else "the " + prose(s, 80, 200)
             .replace(" ", " the ") for s, w in enumerate(["a", "b"] * 40)]
    docs = table(spark, texts)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        runs = []
        for partitions in ("4", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            runs.append(by_id(language_model.score_texts(docs, F.lit(True)), "score", "n_tokens"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    apart = [(runs[0][i][0] - runs[1][i][0]) / runs[0][i][1] for i in runs[0]]
    assert abs(sum(apart) / len(apart)) < 0.005


# -- lines -------------------------------------------------------------------

def test_repeated_lines_stay_in_the_last_document(spark):
    long = "A line that many pages carry in their footer, day after day"
    texts = [f"{prose(s, 20)}\n{'  ' if s % 2 else ''}{long.upper() if s % 3 else long}\t\nshort"
             for s in range(7)] + ODD + [f"only four hold this rather long line of words here\n{i}"
                                         for i in range(4)] + [f"{long}\n{long}"]
    got = by_id(line_dedup.drop_repeated_lines(table(spark, texts)), "text", "n_lines", "n_dropped")
    holders = collections.defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[line.strip(" \t\n\v\f\r").lower()].add(i)
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key := x.strip(" \t\n\v\f\r").lower()) < 40
                or len(holders[key]) < 5 or max(holders[key]) == i]
        assert got[i] == (None if t is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    few = line_dedup.drop_repeated_lines(table(spark, texts), filter_bits=6)
    assert by_id(few, "text", "n_lines", "n_dropped") == got
    assert line_dedup.drop_repeated_lines(empty(spark)).count() == 0


@pytest.mark.parametrize("filter_bits", [8, 16])
def test_filters_of_lines_seen_once_and_twice(filter_bits):
    """Batches of made-up hashes, against counts of their positions."""
    rnd = np.random.default_rng(3)
    batches = [rnd.integers(0, 1 << 62, n).astype(np.uint64) for n in (40, 0, 25)]
    batches.append(np.concatenate([batches[0][:5], batches[2][:3], batches[2][:1]]))
    lines = line_dedup.SeenLines(filter_bits)
    counts = collections.Counter()
    for hashes in batches:
        lines.add(hashes)
        counts.update(line_dedup.positions(hashes, filter_bits).tolist())
    found = [np.concatenate(x) for x in zip(*lines.set_positions(chunk=16), strict=True)]
    assert dict(zip(*map(np.ndarray.tolist, found), strict=True)) == {
        at: seen > 1 for at, seen in counts.items()}
